SELECT load_ts, source_folder, field_name,
       regexp_replace(regexp_replace(given, '\p{L}+', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS row_count, min(given) AS example
FROM raw_cases UNPIVOT (given FOR field_name IN (charge_date, resolution_date, source_modified_ts))
WHERE trim(given, ' ') != '' AND CASE
    WHEN field_name = 'source_modified_ts' THEN {{strict_stamp text=given}} IS NULL
    ELSE {{strict_day text=given}} IS NULL END
GROUP BY ALL
