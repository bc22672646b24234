WITH flagged AS (SELECT *, coalesce(trim(resolution_date, ' '), '') = '' AS is_open FROM raw_cases),
versions AS (
    SELECT *, min(source_modified_ts) FILTER (resolution_date IS NOT NULL)
                  OVER (PARTITION BY case_id) AS first_resolved_ts
    FROM {{cleaned records=flagged}}
    WHERE case_id IS NOT NULL
)
SELECT case_id, count(*) AS row_count, min(source_modified_ts) AS first_ts,
       max(source_modified_ts) AS last_ts, first_resolved_ts,
       count(*) FILTER (is_open AND source_modified_ts > first_resolved_ts) > 0 AS was_reopened
FROM versions
GROUP BY ALL
