SELECT charge_year, charge_month, count(*) AS case_count
FROM fact_cases
GROUP BY ALL
ORDER BY ALL NULLS FIRST
