SELECT *, {{day_of_key key=charge_date_key}} AS charge_date,
       {{day_of_key key=resolution_date_key}} AS resolution_date
FROM fact_cases
LEFT JOIN dim_demographic USING (demographic_key)
LEFT JOIN dim_offence USING (offence_key)
LEFT JOIN dim_outcome USING (outcome_key)
LEFT JOIN dim_region USING (region_key)
