WITH records AS {{csv_records}}
SELECT * EXCLUDE (source_folder, file_name, row_count),
       TIMESTAMP '2026-02-01 02:00:00' AS created_ts, created_ts AS modified_ts
FROM {{newest records=records per=case_id}}
