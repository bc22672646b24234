WITH records AS {{csv_records}}
SELECT * FROM {{merged_cases records=records}}
