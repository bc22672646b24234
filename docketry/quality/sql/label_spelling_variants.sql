WITH spellings AS (
    SELECT field_name, spelling, regexp_replace(lower(spelling), '[ \t_]', '', 'g') AS folded,
           count(*) AS case_count
    FROM curated_cases UNPIVOT (
        spelling FOR field_name IN (region_name, offence_type, age_group, outcome))
    GROUP BY ALL
)
SELECT field_name, spelling, case_count,
       first(spelling) OVER (alike ORDER BY case_count DESC, spelling) AS preferred_spelling,
       count(*) OVER alike AS variant_count
FROM spellings
WHERE folded != ''
WINDOW alike AS (PARTITION BY field_name, folded)
QUALIFY variant_count > 1
