SELECT *, concat_ws(',',
    CASE WHEN coalesce(trim(case_id, ' '), '') = '' THEN 'missing_case_id' END,
    CASE WHEN trim(charge_date, ' ') != '' AND {{strict_day text=charge_date}} IS NULL
         THEN 'bad_charge_date' END,
    CASE WHEN trim(resolution_date, ' ') != '' AND {{strict_day text=resolution_date}} IS NULL
         THEN 'bad_resolution_date' END,
    CASE WHEN trim(source_modified_ts, ' ') != ''
              AND {{strict_stamp text=source_modified_ts}} IS NULL
         THEN 'bad_stamp' END) AS reasons
FROM raw_cases
WHERE reasons != ''
