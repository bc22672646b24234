WITH delivered AS (
    SELECT * FROM {{stamped}}
    QUALIFY row_number() OVER (
        PARTITION BY case_id ORDER BY source_modified_ts DESC, ethnicity DESC) = 1
)
SELECT case_id, stored.ethnicity AS old_ethnicity, delivered.ethnicity AS new_ethnicity,
       delivered.source_modified_ts
FROM curated_cases AS stored JOIN delivered USING (case_id)
WHERE stored.ethnicity != delivered.ethnicity
  AND coalesce(stored.source_modified_ts, '-infinity') <= delivered.source_modified_ts
