WITH stays AS (
    SELECT case_id, source_modified_ts AS since, max(outcome) AS from_outcome
    FROM {{stamped}}
    GROUP BY 1, 2
    QUALIFY from_outcome
        IS DISTINCT FROM lag(from_outcome) OVER (PARTITION BY case_id ORDER BY since)
),
moves AS (
    SELECT *, lead(from_outcome) OVER history AS to_outcome, lead(since) OVER history AS until
    FROM stays
    WINDOW history AS (PARTITION BY case_id ORDER BY since)
)
SELECT from_outcome, to_outcome, count(*) AS transition_count,
       count(DISTINCT case_id) AS case_count, avg(epoch(until - since)) / 86400 AS mean_days
FROM moves
WHERE to_outcome IS NOT NULL
GROUP BY ALL
