WITH cases AS (
    SELECT region_name, offence_type, outcome FROM {{labelled_facts}}
    WHERE resolution_date_key IS NOT NULL AND region_name IS NOT NULL
      AND offence_type IS NOT NULL AND outcome IS NOT NULL
),
trials AS (
    SELECT region_name, candidate, outcome = candidate AS happened,
           avg(happened::INT) OVER (PARTITION BY offence_type, candidate) AS rate
    FROM (SELECT *, unnest((SELECT list(DISTINCT outcome) FROM cases)) AS candidate FROM cases)
)
SELECT region_name, candidate AS outcome, count(*) FILTER (happened) AS observed,
       sum(rate) AS expected, observed / nullif(expected, 0) AS observed_ratio
FROM trials
GROUP BY 1, 2
