WITH compared AS (
    SELECT case_id,
           unnest(['demographic', 'offence', 'outcome', 'region']) AS dimension_name,
           unnest([f.demographic_key, f.offence_key, f.outcome_key, f.region_key]) AS old_key,
           unnest([c.demographic_key, c.offence_key, c.outcome_key, c.region_key]) AS new_key
    FROM fact_cases AS f JOIN {{keyed_cases cases=curated_cases}} AS c USING (case_id)
    WHERE f.source_modified_ts IS NOT DISTINCT FROM c.source_modified_ts
)
SELECT * FROM compared WHERE old_key IS DISTINCT FROM new_key
