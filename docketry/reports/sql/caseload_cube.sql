SELECT grouping(region_name, outcome, gender, charge_year)::INT AS totalled,
       region_name, outcome, gender, charge_year, count(*) AS case_count
FROM {{labelled_facts}}
GROUP BY CUBE (region_name, outcome, gender, charge_year)
HAVING case_count > 0
