WITH cases AS (SELECT * FROM curated_cases WHERE charge_date IS NOT NULL),
days AS (
    SELECT region_name, unnest((
        SELECT generate_series(min(charge_date), max(charge_date), INTERVAL 1 DAY) FROM cases
    ))::DATE AS calendar_date
    FROM (SELECT DISTINCT region_name FROM cases)
)
SELECT days.region_name, calendar_date,
       count(*) FILTER (
           charge_date <= calendar_date AND coalesce(resolution_date > calendar_date, true)
       ) AS open_cases,
       count(*) FILTER (charge_date = calendar_date) AS charged_cases
FROM days JOIN cases ON cases.region_name IS NOT DISTINCT FROM days.region_name
GROUP BY ALL
