-- The curated table as it stands after each load, whose time is given as run_ts.
WITH versions AS (
    SELECT *, TIMESTAMP '-infinity' AS load_ts FROM curated_cases
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_folder, row_count), load_ts AS created_ts, load_ts AS modified_ts
    FROM {{newest records=raw_cases per="case_id, load_ts"}}
)
SELECT * EXCLUDE (load_ts) REPLACE (
    arg_min(ethnicity, load_ts) OVER same_case AS ethnicity,
    arg_min(created_ts, load_ts) OVER same_case AS created_ts)
FROM versions JOIN (SELECT DISTINCT load_ts AS run_ts FROM raw_cases) ON load_ts <= run_ts
WINDOW same_case AS (PARTITION BY case_id, run_ts)
QUALIFY row_number() OVER (same_case ORDER BY source_modified_ts DESC NULLS LAST, load_ts) = 1
