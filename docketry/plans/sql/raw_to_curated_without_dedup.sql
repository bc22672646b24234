SELECT region_name, charge_year, charge_month, count(*) AS row_count
FROM {{cleaned records=raw_cases}}
WHERE case_id IS NOT NULL
GROUP BY ALL
