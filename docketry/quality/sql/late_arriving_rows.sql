WITH marked AS (
    SELECT *, max(source_modified_ts) OVER (
        PARTITION BY case_id ORDER BY load_ts RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS mark
    FROM {{stamped}}
)
SELECT load_ts, source_folder, count(*) AS stamped_rows,
       count(*) FILTER (source_modified_ts < mark) AS late_rows,
       count(*) FILTER (source_modified_ts = mark) AS resent_rows,
       max(date_sub('minute', source_modified_ts, mark))
           FILTER (source_modified_ts < mark) AS max_minutes_behind
FROM marked
GROUP BY ALL
