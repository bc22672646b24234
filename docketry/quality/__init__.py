"""Data quality checks for source files, deliveries and warehouse tables."""
