SELECT case_id, region_name, offence_type, age_group, gender, ethnicity, charge_date,
       resolution_date, outcome, source_modified_ts,
       (resolution_date - charge_date)::INT AS days_to_resolve, charge_year
FROM {{labelled_facts}}
