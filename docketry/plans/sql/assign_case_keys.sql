WITH runs AS (
    SELECT case_id, 1 AS run FROM fact_cases UNION ALL SELECT case_id, 2 FROM curated_cases
)
SELECT case_id, row_number() OVER (ORDER BY min(run), case_id) AS case_key, min(run) AS run_no
FROM runs
GROUP BY case_id
