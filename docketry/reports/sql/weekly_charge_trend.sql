WITH cases AS (
    SELECT region_name, date_trunc('week', charge_date) AS charged_in
    FROM {{labelled_facts}}
    WHERE charge_date IS NOT NULL
),
weeks AS (
    SELECT region_name, unnest((
        SELECT generate_series(min(charged_in), max(charged_in), INTERVAL 7 DAY) FROM cases
    ))::DATE AS week_start
    FROM (SELECT DISTINCT region_name FROM cases)
),
counts AS (
    SELECT weeks.region_name, week_start, isoyear(week_start)::INT AS iso_year,
           week(week_start)::INT AS week_of_year, count(charged_in) AS case_count
    FROM weeks LEFT JOIN cases
      ON cases.region_name IS NOT DISTINCT FROM weeks.region_name AND charged_in = week_start
    GROUP BY ALL
)
SELECT *, CASE WHEN row_number() OVER so_far > 3
               THEN avg(case_count) OVER (so_far ROWS 3 PRECEDING) END AS moving_average
FROM counts
WINDOW so_far AS (PARTITION BY region_name ORDER BY week_start)
