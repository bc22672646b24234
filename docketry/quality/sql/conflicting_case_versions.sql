SELECT case_id, source_modified_ts,
       count(DISTINCT (region_name, offence_type, age_group, gender, ethnicity, charge_date,
                       resolution_date, outcome)) AS variant_count,
       count(*) AS row_count,
       source_modified_ts = max(source_modified_ts) OVER (PARTITION BY case_id) AS is_newest
FROM {{stamped}}
GROUP BY case_id, source_modified_ts
QUALIFY variant_count > 1
