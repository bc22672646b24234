SELECT source_folder, source_modified_ts::DATE AS stamp_date, count(*) AS row_count,
       count(resolution_date) AS resolved_rows, max(load_ts) AS last_load_ts
FROM {{cleaned records=raw_cases}}
WHERE source_modified_ts IS NOT NULL
GROUP BY ALL
