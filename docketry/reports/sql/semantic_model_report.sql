WITH cases AS (
    SELECT 'All cases' AS "all", age_group, gender, ethnicity, offence_type, outcome, region_name,
           charge_year || '-Q' || (charge_month + 2) // 3 AS charge_quarter,
           printf('%d-%02d', charge_year, charge_month) AS charge_month,
           charge_year::VARCHAR AS charge_year,
           resolution_date_key, resolution_date - charge_date AS days
    FROM {{labelled_facts}}
)
SELECT slicer, slice, count(*) AS case_count,
       count(*) FILTER (resolution_date_key IS NULL) AS open_count,
       count(resolution_date_key) AS resolved_count, resolved_count / case_count AS resolved_share,
       avg(days) FILTER (days >= 0) AS mean_days_to_resolve,
       case_count / (SELECT count(*) FROM fact_cases) AS case_share
FROM cases UNPIVOT INCLUDE NULLS (slice FOR slicer IN (
    "all", age_group, gender, ethnicity, offence_type, outcome, region_name, charge_year,
    charge_quarter, charge_month))
GROUP BY 1, 2
