WITH cases AS (SELECT *, TIMESTAMP '2026-02-01 02:00:00' AS run_ts FROM curated_cases)
SELECT * FROM {{refreshed_facts cases=cases from_stored=false}}
