WITH lines AS (
    SELECT *, line_no != 1 AND trim(line_text, ' ') != '' AS is_data,
           len(string_split(array_to_string(string_split(line_text, '"')[1:-1:2], ''), ','))
               AS fields
    FROM source_lines
)
SELECT source_folder, file_name,
       bool_or(line_no = 1 AND lower(replace(ltrim(line_text, chr(65279)), '"', '')) = lower(
           'CaseID,Region,OffenceType,AgeGroup,Gender,Ethnicity,ChargeDate,ResolutionDate,'
           || 'Outcome,SourceModifiedTS'
       )) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (NOT is_data AND line_no != 1) AS blank_lines,
       count(*) FILTER (is_data AND fields < 10) AS short_lines,
       count(*) FILTER (is_data AND fields > 10) AS long_lines
FROM lines
GROUP BY ALL
