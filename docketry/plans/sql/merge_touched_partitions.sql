WITH written AS (
    SELECT *, old.charge_year IS NOT DISTINCT FROM charge_year
              AND old.charge_month IS NOT DISTINCT FROM charge_month AS stays
    FROM {{written_cases records=raw_cases}}
),
events AS (
    SELECT charge_year, charge_month, 'before' AS event FROM curated_cases
    UNION ALL
    SELECT charge_year, charge_month, 'after' FROM {{merged_cases records=raw_cases}}
    UNION ALL
    SELECT charge_year, charge_month, if(is_insert, 'new', if(stays, 'stay', 'in')) FROM written
    UNION ALL
    SELECT old.charge_year, old.charge_month, 'out' FROM written WHERE NOT (is_insert OR stays)
)
SELECT charge_year, charge_month,
       count(*) FILTER (event = 'before') AS rows_before,
       count(*) FILTER (event = 'new') AS inserted,
       count(*) FILTER (event = 'stay') AS updated_in_place,
       count(*) FILTER (event = 'in') AS moved_in,
       count(*) FILTER (event = 'out') AS moved_out,
       count(*) FILTER (event = 'after') AS rows_after,
       bool_or(event NOT IN ('before', 'after')) AS is_touched
FROM events
GROUP BY ALL
