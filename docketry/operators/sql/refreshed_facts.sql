-- The fact table after one refresh for each run_ts in $cases, oldest first.
WITH demographics AS {{grown_members dimension=dim_demographic key=demographic_key cases=$cases
    labels="age_group, gender, ethnicity" is_member=true from_stored=$from_stored}},
offences AS {{grown_members dimension=dim_offence key=offence_key cases=$cases
    labels=offence_type is_member="offence_type != ''" from_stored=$from_stored}},
outcomes AS {{grown_members dimension=dim_outcome key=outcome_key cases=$cases
    labels=outcome is_member="outcome != ''" from_stored=$from_stored}},
regions AS {{grown_members dimension=dim_region key=region_key cases=$cases
    labels=region_name is_member="region_name != ''" from_stored=$from_stored}},
versions AS (
    SELECT *, TIMESTAMP '-infinity' AS run_ts FROM fact_cases WHERE $from_stored
    UNION ALL
    SELECT case_id, demographic_key, offence_key, outcome_key, region_key,
           strftime(charge_date, '%Y%m%d')::INT,
           CASE WHEN resolution_date >= min(charge_date) OVER (PARTITION BY run_ts)
                THEN strftime(resolution_date, '%Y%m%d')::INT END,
           source_modified_ts, run_ts, run_ts,
           year(charge_date)::INT, month(charge_date)::INT, run_ts
    FROM $cases
    LEFT JOIN demographics USING (age_group, gender, ethnicity)
    LEFT JOIN offences USING (offence_type)
    LEFT JOIN outcomes USING (outcome)
    LEFT JOIN regions USING (region_name)
)
SELECT * EXCLUDE (run_ts)
       REPLACE (arg_min(created_ts, run_ts) OVER (PARTITION BY case_id) AS created_ts)
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY case_id ORDER BY source_modified_ts DESC NULLS LAST, run_ts) = 1
