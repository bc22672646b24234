SELECT coalesce(batch.case_id, stored.case_id) AS case_id,
       CASE WHEN stored.case_id IS NULL THEN 'insert'
            WHEN batch.case_id IS NULL THEN 'absent'
            WHEN batch.source_modified_ts IS NULL THEN 'no_stamp'
            WHEN batch.source_modified_ts = stored.source_modified_ts THEN 'unchanged'
            WHEN batch.source_modified_ts < stored.source_modified_ts THEN 'stale'
            ELSE 'update' END AS action,
       batch.source_modified_ts AS batch_ts, stored.source_modified_ts AS stored_ts
FROM {{newest records=raw_cases per=case_id}} AS batch
FULL JOIN curated_cases AS stored ON stored.case_id = batch.case_id
