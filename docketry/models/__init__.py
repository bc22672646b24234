"""Planning models. They are trained on aggregate counts and never use demographic data."""
