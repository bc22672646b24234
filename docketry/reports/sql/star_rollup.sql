SELECT region_name, offence_type, outcome, charge_year, count(*) AS case_count,
       count(resolution_date_key) AS resolved_count
FROM {{labelled_facts}}
GROUP BY ALL
