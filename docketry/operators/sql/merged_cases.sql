WITH written AS {{written_cases records=$records}}
SELECT * FROM curated_cases WHERE case_id NOT IN (SELECT case_id FROM written)
UNION ALL
SELECT case_id, region_name, offence_type, age_group, gender, coalesce(old.ethnicity, ethnicity),
       charge_date, resolution_date, outcome, source_modified_ts, charge_year, charge_month,
       coalesce(old.created_ts, TIMESTAMP '2026-02-01 02:00:00'), TIMESTAMP '2026-02-01 02:00:00'
FROM written
