SELECT source_folder, file_name, f[1] AS case_id, f[2] AS region_name, f[3] AS offence_type,
       f[4] AS age_group, f[5] AS gender, f[6] AS ethnicity, f[7] AS charge_date,
       f[8] AS resolution_date, f[9] AS outcome, f[10] AS source_modified_ts
FROM (SELECT *, {{csv_fields line=line_text}} AS f FROM source_lines)
WHERE line_no != 1 AND trim(line_text, ' ') != ''
