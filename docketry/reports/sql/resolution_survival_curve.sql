WITH cases AS (
    SELECT region_name, coalesce(resolution_date <= '2024-12-31', false) AS is_resolved,
           (if(is_resolved, resolution_date, DATE '2024-12-31') - charge_date)::INT AS days
    FROM curated_cases
    WHERE charge_date <= '2024-12-31' AND coalesce(resolution_date >= charge_date, true)
),
steps AS (
    SELECT region_name, days AS elapsed_days, count(*) AS resolved_count
    FROM cases WHERE is_resolved
    GROUP BY ALL
),
risks AS (
    SELECT steps.region_name, elapsed_days, count(*) AS at_risk, resolved_count
    FROM steps JOIN cases
      ON cases.region_name IS NOT DISTINCT FROM steps.region_name AND days >= elapsed_days
    GROUP BY ALL
)
SELECT *, product(1 - resolved_count / at_risk)
              OVER (PARTITION BY region_name ORDER BY elapsed_days) AS still_open
FROM risks
