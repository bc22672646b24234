WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY source_folder, file_name ORDER BY line_no) AS place,
           {{csv_fields line=line_text}} AS f
    FROM source_lines SEMI JOIN region_manifest USING (source_folder)
)
SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no
FROM raw_cases WHERE load_ts != TIMESTAMP '2026-02-01 02:00:00'
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], source_folder,
       TIMESTAMP '2026-02-01 02:00:00', file_name, place
FROM lines WHERE line_no != 1 AND trim(line_text, ' ') != ''
