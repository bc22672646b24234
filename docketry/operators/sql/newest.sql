SELECT *, count(*) OVER (PARTITION BY $per) AS row_count
FROM {{cleaned records=$records}}
WHERE case_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY $per
    ORDER BY source_modified_ts DESC NULLS LAST, region_name DESC NULLS LAST,
             offence_type DESC NULLS LAST, age_group DESC, gender DESC, ethnicity DESC,
             charge_date DESC NULLS LAST, resolution_date DESC NULLS LAST, outcome DESC) = 1
