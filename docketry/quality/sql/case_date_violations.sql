WITH cases AS (SELECT *, source_modified_ts::DATE AS stamp_date FROM curated_cases)
SELECT case_id, 'no_charge_date' AS rule_name, region_name, NULL::INT AS days_off
FROM cases WHERE charge_date IS NULL
UNION ALL
SELECT case_id, 'resolved_before_charge', region_name, (charge_date - resolution_date)::INT
FROM cases WHERE resolution_date < charge_date
UNION ALL
SELECT case_id, 'charged_after_stamp', region_name, (charge_date - stamp_date)::INT
FROM cases WHERE charge_date > stamp_date
UNION ALL
SELECT case_id, 'resolved_after_stamp', region_name, (resolution_date - stamp_date)::INT
FROM cases WHERE resolution_date > stamp_date
UNION ALL
SELECT case_id, 'open_but_resolved', region_name, NULL
FROM cases WHERE outcome = 'Open' AND resolution_date IS NOT NULL
