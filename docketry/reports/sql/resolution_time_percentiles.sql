SELECT region_name, year(resolution_date)::INT AS resolution_year, count(*) AS case_count,
       avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, max(days) AS max_days
FROM (SELECT *, (resolution_date - charge_date)::INT AS days FROM curated_cases)
WHERE days >= 0
GROUP BY ALL
