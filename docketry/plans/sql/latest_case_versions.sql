SELECT * EXCLUDE (source_folder, load_ts, charge_year, charge_month, row_count),
       row_count - 1 AS superseded_rows
FROM {{newest records=raw_cases per=case_id}}
