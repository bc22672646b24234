WITH cases AS {{cases_after_each_load}}
SELECT * FROM {{refreshed_facts cases=cases from_stored=true}}
