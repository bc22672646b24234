WITH listed AS (
    SELECT DISTINCT source_folder, true AS is_listed FROM region_manifest
    WHERE source_folder IS NOT NULL
)
SELECT source_folder,
       CASE WHEN count(is_listed) = 0 THEN 'unlisted'
            WHEN count(line_no) = 0 THEN 'missing' ELSE 'landed' END AS status,
       count(DISTINCT file_name) FILTER (is_listed) AS file_count,
       count(line_no) FILTER (is_listed) AS line_count,
       coalesce(sum(strlen(line_text)) FILTER (is_listed), 0)::BIGINT AS byte_count
FROM listed FULL JOIN source_lines USING (source_folder)
GROUP BY ALL
