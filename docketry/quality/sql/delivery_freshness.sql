WITH folders AS (
    SELECT source_folder FROM region_manifest WHERE source_folder IS NOT NULL
    UNION SELECT source_folder FROM raw_cases
),
expected AS (
    SELECT unnest((SELECT list(DISTINCT load_ts) FROM raw_cases)) AS load_ts, source_folder,
           coalesce(source_folder IN (FROM region_manifest), false) AS is_listed
    FROM folders
)
SELECT load_ts, source_folder, is_listed, count(outcome) AS row_count,
       count(*) FILTER (source_modified_ts > load_ts) AS future_rows,
       max(source_modified_ts) FILTER (source_modified_ts <= load_ts) AS newest_ts,
       date_sub('minute', newest_ts, load_ts) AS lag_minutes
FROM expected LEFT JOIN {{cleaned records=raw_cases}} USING (load_ts, source_folder)
GROUP BY load_ts, source_folder, is_listed
