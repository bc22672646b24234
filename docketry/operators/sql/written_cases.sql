-- The newest versions that pass the freshness guard, beside the stored row as the struct "old".
SELECT batch.*, stored.case_id IS NULL AS is_insert, stored AS old
FROM {{newest records=$records per=case_id}} AS batch
LEFT JOIN curated_cases AS stored ON stored.case_id = batch.case_id
WHERE stored.case_id IS NULL
   OR batch.source_modified_ts > coalesce(stored.source_modified_ts, '-infinity')
