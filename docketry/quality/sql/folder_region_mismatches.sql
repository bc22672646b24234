WITH cases AS (
    SELECT source_folder, nullif(region_name, '') AS region_name, case_id,
           count(*) OVER (PARTITION BY source_folder) AS folder_rows
    FROM {{cleaned records=raw_cases}}
)
SELECT source_folder, region_name, count(*) AS row_count, count(DISTINCT case_id) AS case_count,
       count(*) / max(folder_rows) AS folder_share
FROM cases
WHERE replace(lower(region_name), '_', ' ') IS DISTINCT FROM replace(lower(source_folder), '_', ' ')
GROUP BY ALL
