SELECT coalesce(c.case_id, f.case_id) AS case_id,
       CASE WHEN f.case_id IS NULL THEN 'missing_in_fact'
            WHEN c.case_id IS NULL THEN 'missing_in_curated'
            WHEN coalesce(f.source_modified_ts, '-infinity') < c.source_modified_ts
                THEN 'fact_behind'
            ELSE 'fact_ahead' END AS status,
       c.source_modified_ts AS curated_ts, f.source_modified_ts AS fact_ts
FROM curated_cases AS c FULL JOIN fact_cases AS f ON c.case_id = f.case_id
WHERE c.case_id IS NULL OR f.case_id IS NULL OR curated_ts IS DISTINCT FROM fact_ts
