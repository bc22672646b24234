WITH counts AS (
    SELECT region_name, charge_year, offence_type, count(*) AS case_count
    FROM {{labelled_facts}}
    WHERE charge_year IS NOT NULL AND region_name IS NOT NULL AND offence_type IS NOT NULL
    GROUP BY ALL
)
SELECT region_name, charge_year,
       (row_number() OVER (peers ORDER BY case_count DESC, offence_type))::INT AS place,
       offence_type, case_count, case_count / sum(case_count) OVER peers AS case_share
FROM counts
WINDOW peers AS (PARTITION BY region_name, charge_year)
QUALIFY place <= 5
