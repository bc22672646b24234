WITH states AS (
    SELECT case_id, region_name, offence_type, outcome, source_modified_ts AS valid_from
    FROM {{stamped}}
    QUALIFY row_number() OVER (
        PARTITION BY case_id, source_modified_ts
        ORDER BY region_name DESC NULLS LAST, offence_type DESC NULLS LAST, outcome DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY (region_name, offence_type, outcome) IS DISTINCT FROM
        lag((region_name, offence_type, outcome)) OVER (PARTITION BY case_id ORDER BY valid_from)
)
SELECT case_id, (row_number() OVER history)::INT AS version_no, region_name, offence_type, outcome,
       valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY case_id ORDER BY valid_from)
