SELECT * EXCLUDE (run_ts) FROM {{cases_after_each_load}}
WHERE run_ts = (SELECT max(load_ts) FROM raw_cases)
