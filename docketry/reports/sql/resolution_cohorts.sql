SELECT strftime(charge_date, '%Y%m')::INT AS month_year_key, within_days, count(*) AS case_count,
       count(*) FILTER (resolution_date - charge_date <= within_days) AS resolved_count,
       resolved_count / case_count AS resolved_share
FROM (SELECT *, unnest([30, 90, 180, 365]) AS within_days FROM curated_cases)
WHERE coalesce(resolution_date >= charge_date, true)
  AND last_day(charge_date) + within_days <= '2024-12-31'
GROUP BY 1, 2
