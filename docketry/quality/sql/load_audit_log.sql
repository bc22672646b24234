WITH tables AS (
    SELECT run_ts AS load_ts, count(*) AS table_rows,
           count(*) FILTER (created_ts = run_ts) AS inserted,
           count(*) FILTER (created_ts != run_ts AND modified_ts = run_ts) AS updated
    FROM {{cases_after_each_load}}
    GROUP BY ALL
),
loads AS (
    SELECT load_ts, count(*) AS rows_read, count(case_id) AS with_id,
           count(DISTINCT trim(case_id, ' ')) AS cases
    FROM raw_cases
    GROUP BY ALL
)
SELECT load_ts, rows_read, rows_read - with_id AS rejected, with_id - cases AS superseded,
       inserted, updated, cases - inserted - updated AS ignored, table_rows
FROM loads JOIN tables USING (load_ts)
