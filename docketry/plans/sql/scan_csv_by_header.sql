WITH lines AS (
    SELECT *, if(line_no = 1, lower(ltrim(line_text, chr(65279))), line_text) AS plain_text,
           {{csv_fields line=plain_text}} AS f
    FROM source_lines
),
headers AS (
    SELECT source_folder, file_name, f AS names FROM lines
    WHERE line_no = 1 AND list_bool_and(list_transform(
        ['caseid', 'region', 'offencetype', 'agegroup', 'gender', 'ethnicity', 'chargedate',
         'resolutiondate', 'outcome', 'sourcemodifiedts'],
        lambda wanted: len(list_filter(f, lambda given: given = wanted)) = 1))
)
SELECT source_folder, file_name,
       f[list_position(names, 'caseid')] AS case_id,
       f[list_position(names, 'region')] AS region_name,
       f[list_position(names, 'offencetype')] AS offence_type,
       f[list_position(names, 'agegroup')] AS age_group,
       f[list_position(names, 'gender')] AS gender,
       f[list_position(names, 'ethnicity')] AS ethnicity,
       f[list_position(names, 'chargedate')] AS charge_date,
       f[list_position(names, 'resolutiondate')] AS resolution_date,
       f[list_position(names, 'outcome')] AS outcome,
       f[list_position(names, 'sourcemodifiedts')] AS source_modified_ts
FROM lines JOIN headers USING (source_folder, file_name)
WHERE line_no != 1 AND trim(line_text, ' ') != ''
