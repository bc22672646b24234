WITH versions AS (
    SELECT *, TIMESTAMP '-infinity' AS load_ts FROM curated_cases
    UNION ALL BY NAME
    SELECT * EXCLUDE (source_folder), load_ts AS created_ts, load_ts AS modified_ts
    FROM {{cleaned records=raw_cases}}
    WHERE case_id IS NOT NULL
)
SELECT * EXCLUDE (load_ts)
       REPLACE (arg_min(created_ts, load_ts) OVER (PARTITION BY case_id) AS created_ts)
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY case_id
    ORDER BY source_modified_ts DESC NULLS LAST, load_ts, region_name DESC NULLS LAST,
             offence_type DESC NULLS LAST, age_group DESC, gender DESC, ethnicity DESC,
             charge_date DESC NULLS LAST, resolution_date DESC NULLS LAST, outcome DESC) = 1
