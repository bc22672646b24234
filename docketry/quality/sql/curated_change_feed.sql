WITH compared AS (
    SELECT case_id,
           unnest(['region_name', 'offence_type', 'age_group', 'gender', 'charge_date',
                   'resolution_date', 'outcome']) AS field_name,
           unnest([old.region_name, old.offence_type, old.age_group, old.gender,
                   old.charge_date::VARCHAR, old.resolution_date::VARCHAR,
                   old.outcome]) AS old_value,
           unnest([region_name, offence_type, age_group, gender, charge_date::VARCHAR,
                   resolution_date::VARCHAR, outcome]) AS new_value,
           source_modified_ts
    FROM {{written_cases records=raw_cases}}
    WHERE NOT is_insert
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
