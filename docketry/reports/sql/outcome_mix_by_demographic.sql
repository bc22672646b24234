WITH cases AS (
    SELECT age_group, gender, ethnicity, outcome,
           count(*) OVER (PARTITION BY outcome) / count(*) OVER () AS overall_share
    FROM {{labelled_facts}}
    WHERE resolution_date_key IS NOT NULL AND gender IS NOT NULL AND outcome IS NOT NULL
)
SELECT field_name, field_value, outcome, count(*) AS case_count,
       case_count / sum(case_count) OVER (PARTITION BY field_name, field_value) AS outcome_share,
       outcome_share / max(overall_share) AS share_ratio
FROM cases UNPIVOT (field_value FOR field_name IN (age_group, gender, ethnicity))
GROUP BY 1, 2, 3
