SELECT DISTINCT * EXCLUDE (source_folder, load_ts) FROM raw_cases
