WITH cases AS (SELECT *, 1 AS run_ts FROM curated_cases)
SELECT * FROM {{grown_members dimension=dim_demographic key=demographic_key cases=cases
    labels="age_group, gender, ethnicity" is_member=true from_stored=true}}
