WITH delivered AS (
    SELECT trim(case_id, ' ') AS case_id, {{strict_stamp text=source_modified_ts}} AS stamp
    FROM raw_cases
)
SELECT case_id, resolution_date,
       (SELECT count(*) FROM delivered WHERE case_id = stored.case_id) AS raw_rows,
       (SELECT count(*) FROM fact_cases WHERE case_id = stored.case_id) AS fact_rows
FROM curated_cases AS stored
WHERE resolution_date < DATE '2022-01-01' AND source_modified_ts < TIMESTAMP '2022-01-01'
  AND NOT EXISTS (
      FROM delivered WHERE case_id = stored.case_id AND stamp > stored.source_modified_ts)
