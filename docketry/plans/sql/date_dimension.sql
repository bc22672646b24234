WITH days AS (
    SELECT unnest(generate_series(
        min(charge_date), greatest(max(charge_date), max(resolution_date)), INTERVAL 1 DAY
    ))::DATE AS d
    FROM curated_cases
)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS calendar_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month,
       strftime(d, '%B') AS month_name, strftime(d, '%Y%m')::INT AS month_year_key,
       strftime(d, '%b %Y') AS month_year, day(d)::INT AS day_of_month,
       strftime(d, '%A') AS day_of_week, week(d)::INT AS week_of_year
FROM days
