-- The curated table after the loads of $records are merged into it, oldest first.
WITH versions AS (
    SELECT *, TIMESTAMP '-infinity' AS load_ts FROM curated_cases
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_folder, row_count), load_ts AS created_ts, load_ts AS modified_ts
    FROM {{newest records=$records per="case_id, load_ts"}}
)
SELECT * EXCLUDE (load_ts) REPLACE (
    arg_min(ethnicity, load_ts) OVER same_case AS ethnicity,
    arg_min(created_ts, load_ts) OVER same_case AS created_ts)
FROM versions
WINDOW same_case AS (PARTITION BY case_id)
QUALIFY row_number() OVER (same_case ORDER BY source_modified_ts DESC NULLS LAST, load_ts) = 1
