SELECT case_id, demographic_key, offence_key, outcome_key, region_key,
       strftime(charge_date, '%Y%m%d')::INT AS charge_date_key,
       CASE WHEN resolution_date >= min(charge_date) OVER ()
            THEN strftime(resolution_date, '%Y%m%d')::INT END AS resolution_date_key,
       source_modified_ts,
       TIMESTAMP '2026-02-01 02:00:00' AS created_ts,
       TIMESTAMP '2026-02-01 02:00:00' AS modified_ts,
       year(charge_date)::INT AS charge_year, month(charge_date)::INT AS charge_month
FROM {{keyed_cases cases=curated_cases}}
