SELECT *, year(charge_date)::INT AS charge_year, month(charge_date)::INT AS charge_month
FROM (
    SELECT * REPLACE (
        trim(case_id, ' ') AS case_id,
        {{title text="trim(region_name, ' ')"}} AS region_name,
        trim(offence_type, ' ') AS offence_type,
        coalesce(nullif(trim(age_group, ' '), ''), 'Unknown') AS age_group,
        {{title text="coalesce(nullif(trim(gender, ' '), ''), 'Unknown')"}} AS gender,
        {{title text="coalesce(nullif(trim(ethnicity, ' '), ''), 'Unknown')"}} AS ethnicity,
        {{strict_day text=charge_date}} AS charge_date,
        {{strict_day text=resolution_date}} AS resolution_date,
        coalesce(nullif(trim(outcome, ' '), ''), 'Open') AS outcome,
        {{strict_stamp text=source_modified_ts}} AS source_modified_ts)
    FROM $records
)
