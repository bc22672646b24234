WITH records AS (SELECT * FROM {{csv_records}} SEMI JOIN region_manifest USING (source_folder)),
cases AS (
    SELECT *, TIMESTAMP '2026-02-01 02:00:00' AS run_ts FROM {{merged_cases records=records}}
)
SELECT * FROM {{refreshed_facts cases=cases from_stored=true}}
