SELECT case_id, region_name, charge_date, source_modified_ts
FROM curated_cases AS stored
WHERE resolution_date IS NULL
  AND NOT EXISTS (FROM raw_cases AS raw WHERE trim(raw.case_id, ' ') = stored.case_id)
