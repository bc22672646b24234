SELECT * FROM {{cleaned records=raw_cases}}
WHERE case_id IS NOT NULL AND source_modified_ts IS NOT NULL
