SELECT * FROM $cases
LEFT JOIN dim_demographic USING (age_group, gender, ethnicity)
LEFT JOIN dim_offence USING (offence_type)
LEFT JOIN dim_outcome USING (outcome)
LEFT JOIN dim_region USING (region_name)
