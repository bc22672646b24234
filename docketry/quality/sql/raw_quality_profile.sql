SELECT load_ts, source_folder, field_name, count(*) AS row_count,
       count(*) FILTER (coalesce(trim(given, ' '), '') = '') AS blank_count,
       count(DISTINCT nullif(trim(given, ' '), '')) AS distinct_count,
       count(*) FILTER (trim(given, ' ') != '' AND CASE
           WHEN field_name LIKE '%date' THEN {{strict_day text=given}} IS NULL
           WHEN field_name = 'source_modified_ts' THEN {{strict_stamp text=given}} IS NULL
       END) AS unreadable_count,
       max(length(given))::INT AS max_length
FROM raw_cases UNPIVOT INCLUDE NULLS (given FOR field_name IN (
    case_id, region_name, offence_type, age_group, gender, ethnicity, charge_date, resolution_date,
    outcome, source_modified_ts))
GROUP BY ALL
