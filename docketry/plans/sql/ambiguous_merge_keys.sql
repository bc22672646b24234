SELECT load_ts, batch.case_id,
       if(stored.case_id IS NULL, 'double_insert', 'ambiguous_update') AS problem,
       count(*) FILTER (
           stored.case_id IS NULL
           OR batch.source_modified_ts > coalesce(stored.source_modified_ts, '-infinity')
       ) AS writing_rows,
       count(*) AS row_count
FROM {{cleaned records=raw_cases}} AS batch
LEFT JOIN curated_cases AS stored ON stored.case_id = batch.case_id
WHERE batch.case_id IS NOT NULL
GROUP BY ALL
HAVING writing_rows > 1
