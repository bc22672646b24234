WITH cases AS (
    SELECT region_name, date_trunc('month', charge_date) AS charged_in,
           date_trunc('month', resolution_date) AS resolved_in
    FROM {{labelled_facts}}
    WHERE charge_date IS NOT NULL AND coalesce(resolution_date >= charge_date, true)
),
months AS (
    SELECT region_name, unnest((
        SELECT generate_series(min(charged_in), max(charged_in), INTERVAL 1 MONTH) FROM cases
    )) AS month_start
    FROM (SELECT DISTINCT region_name FROM cases)
)
SELECT months.region_name, strftime(month_start, '%Y%m')::INT AS month_year_key,
       count(*) FILTER (charged_in = month_start) AS charged,
       count(*) FILTER (resolved_in = month_start) AS resolved,
       count(*) FILTER (
           charged_in <= month_start AND coalesce(resolved_in > month_start, true)) AS backlog
FROM months JOIN cases ON cases.region_name IS NOT DISTINCT FROM months.region_name
GROUP BY ALL
