WITH standing AS (
    SELECT month_end, case_id, outcome
    FROM (SELECT last_day(make_date(2025, range, 1)) AS month_end FROM range(1, 13))
    JOIN {{stamped}} ON source_modified_ts::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, case_id ORDER BY source_modified_ts DESC, outcome DESC) = 1
)
SELECT month_end, outcome, count(*) AS case_count FROM standing GROUP BY ALL
