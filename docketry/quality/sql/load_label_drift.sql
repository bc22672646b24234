WITH shares AS (
    SELECT source_folder, load_ts, field_name, coalesce(lower(trim(given, ' ')), '') AS label,
           count(*) / sum(count(*)) OVER (PARTITION BY source_folder, load_ts, field_name) AS share
    FROM raw_cases UNPIVOT INCLUDE NULLS (
        given FOR field_name IN (offence_type, age_group, gender, ethnicity, outcome))
    GROUP BY 1, 2, 3, 4
),
deliveries AS (
    SELECT *, lag(load_ts) OVER (PARTITION BY source_folder ORDER BY load_ts) AS previous_load_ts
    FROM (SELECT DISTINCT source_folder, load_ts FROM raw_cases)
    QUALIFY previous_load_ts IS NOT NULL
),
compared AS (
    SELECT d.*, field_name, label,
           sum(if(s.load_ts = d.load_ts, share, 0)) AS share_now,
           sum(if(s.load_ts = d.load_ts, 0, share)) AS share_before
    FROM deliveries AS d JOIN shares AS s
      ON s.source_folder = d.source_folder AND s.load_ts IN (d.load_ts, d.previous_load_ts)
    GROUP BY ALL
)
SELECT source_folder, load_ts, field_name, previous_load_ts,
       sum(abs(share_now - share_before)) / 2 AS distance,
       count(*) FILTER (share_before = 0) AS new_values
FROM compared
GROUP BY ALL
