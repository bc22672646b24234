SELECT region_name, charge_year, charge_month, count(*) AS case_count
FROM curated_cases
GROUP BY ALL
ORDER BY ALL NULLS FIRST
