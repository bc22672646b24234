WITH records AS {{csv_records}},
merged AS {{merged_cases records=records}},
cases AS (SELECT *, TIMESTAMP '2026-02-01 02:00:00' AS run_ts FROM merged),
facts AS {{refreshed_facts cases=cases from_stored=true}},
members(table_name, member_key, is_new) AS (
    SELECT 'dim_demographic', demographic_key, is_new
    FROM {{grown_members dimension=dim_demographic key=demographic_key cases=cases
        labels="age_group, gender, ethnicity" is_member=true from_stored=true}}
    UNION ALL
    SELECT 'dim_offence', offence_key, is_new
    FROM {{grown_members dimension=dim_offence key=offence_key cases=cases
        labels=offence_type is_member="offence_type != ''" from_stored=true}}
    UNION ALL
    SELECT 'dim_outcome', outcome_key, is_new
    FROM {{grown_members dimension=dim_outcome key=outcome_key cases=cases
        labels=outcome is_member="outcome != ''" from_stored=true}}
    UNION ALL
    SELECT 'dim_region', region_key, is_new
    FROM {{grown_members dimension=dim_region key=region_key cases=cases
        labels=region_name is_member="region_name != ''" from_stored=true}}
    UNION ALL
    SELECT 'dim_date', strftime(unnest(generate_series(min(charge_date),
        greatest(max(charge_date), max(resolution_date)), INTERVAL 1 DAY)), '%Y%m%d')::BIGINT, true
    FROM merged
),
dimensions(table_name) AS (
    VALUES ('dim_date'), ('dim_demographic'), ('dim_offence'), ('dim_outcome'), ('dim_region')
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(member_key) AS rows_after,
       0::BIGINT AS changed_rows, max(member_key) AS greatest_key
FROM dimensions LEFT JOIN members USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'curated_cases', (SELECT count(*) FROM curated_cases), (SELECT count(*) FROM merged),
       (SELECT count(*) FROM (FROM curated_cases EXCEPT FROM merged)), NULL
UNION ALL
SELECT 'fact_cases', (SELECT count(*) FROM fact_cases), (SELECT count(*) FROM facts),
       (SELECT count(*) FROM (FROM fact_cases EXCEPT FROM facts)), NULL
