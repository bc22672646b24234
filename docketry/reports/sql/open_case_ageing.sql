WITH waiting AS (
    SELECT *, (DATE '2024-12-31' - charge_date)::INT AS days FROM curated_cases
    WHERE charge_date <= '2024-12-31' AND coalesce(resolution_date > '2024-12-31', true)
)
SELECT region_name,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180'
            WHEN days <= 365 THEN '181-365' ELSE '366+' END AS age_band,
       count(*) AS case_count, max(days) AS oldest_days,
       first(case_id ORDER BY days DESC, case_id) AS oldest_case_id
FROM waiting
GROUP BY ALL
