WITH cases AS {{cleaned records=raw_cases}}
SELECT case_id, demographic_key, offence_key, outcome_key, region_key,
       strftime(charge_date, '%Y%m%d')::INT AS charge_date_key,
       strftime(resolution_date, '%Y%m%d')::INT AS resolution_date_key,
       source_modified_ts, load_ts,
       demographic_key IS NULL OR outcome_key IS NULL
           OR (offence_key IS NULL AND coalesce(offence_type, '') != '')
           OR (region_key IS NULL AND coalesce(region_name, '') != '') AS needs_member
FROM {{keyed_cases cases=cases}}
WHERE case_id IS NOT NULL
