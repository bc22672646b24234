WITH withdrawn AS (
    SELECT source_folder, load_ts FROM raw_cases GROUP BY ALL
    HAVING 4 * count_if(trim(charge_date, ' ') != '' AND {{strict_day text=charge_date}} IS NULL)
           > count(*)
),
remaining AS (SELECT * FROM raw_cases ANTI JOIN withdrawn USING (source_folder, load_ts)),
merged AS {{replayed_cases records=raw_cases}},
corrected AS {{replayed_cases records=remaining}}
SELECT case_id, if(corrected.case_id IS NULL, 'removed', 'restored') AS action,
       corrected.* EXCLUDE (case_id)
FROM (SELECT * FROM merged EXCEPT SELECT * FROM corrected) LEFT JOIN corrected USING (case_id)
