WITH cases AS (SELECT *, 1 AS run_ts FROM curated_cases)
SELECT 'offence' AS dimension_name, offence_key AS member_key, offence_type AS member_label, is_new
FROM {{grown_members dimension=dim_offence key=offence_key cases=cases
    labels=offence_type is_member="offence_type != ''" from_stored=true}}
UNION ALL
SELECT 'outcome', * FROM {{grown_members dimension=dim_outcome key=outcome_key cases=cases
    labels=outcome is_member="outcome != ''" from_stored=true}}
UNION ALL
SELECT 'region', * FROM {{grown_members dimension=dim_region key=region_key cases=cases
    labels=region_name is_member="region_name != ''" from_stored=true}}
