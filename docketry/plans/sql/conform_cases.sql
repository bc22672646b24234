SELECT * EXCLUDE (source_folder, load_ts), source_folder, load_ts
FROM {{cleaned records=raw_cases}}
