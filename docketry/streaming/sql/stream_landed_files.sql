WITH records AS {{csv_records}}
SELECT * EXCLUDE (charge_year, charge_month)
FROM {{cleaned records=records}}
WHERE case_id IS NOT NULL
