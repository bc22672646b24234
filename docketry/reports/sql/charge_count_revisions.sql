WITH loads AS (
    SELECT load_ts AS after_load, lead(load_ts) OVER (ORDER BY load_ts) AS next_load
    FROM (SELECT DISTINCT load_ts FROM raw_cases)
),
standing AS (
    SELECT after_load, next_load, strftime(charge_date, '%Y%m')::INT AS month_year_key
    FROM loads JOIN {{cleaned records=raw_cases}} ON load_ts <= after_load AND case_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY after_load, case_id
        ORDER BY source_modified_ts DESC NULLS LAST, load_ts, charge_date DESC NULLS LAST) = 1
)
SELECT load_ts, month_year_key, count(*) FILTER (sign > 0) AS case_count,
       sum(sign)::BIGINT AS revision
FROM (SELECT *, unnest([after_load, next_load]) AS load_ts, unnest([1, -1]) AS sign FROM standing)
WHERE load_ts IS NOT NULL AND month_year_key IS NOT NULL
GROUP BY ALL
