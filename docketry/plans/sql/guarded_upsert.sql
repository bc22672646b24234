WITH written AS {{written_cases records=raw_cases}}
SELECT *, 'keep' AS action FROM curated_cases WHERE case_id NOT IN (SELECT case_id FROM written)
UNION ALL
SELECT case_id, region_name, offence_type, age_group, gender, ethnicity, charge_date,
       resolution_date, outcome, source_modified_ts, charge_year, charge_month,
       coalesce(old.created_ts, TIMESTAMP '2026-02-01 02:00:00'), TIMESTAMP '2026-02-01 02:00:00',
       if(is_insert, 'insert', 'update')
FROM written
