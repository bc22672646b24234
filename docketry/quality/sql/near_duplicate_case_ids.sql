WITH ids AS (
    SELECT case_id, true AS stored FROM curated_cases
    UNION ALL SELECT trim(case_id, ' '), false FROM raw_cases
)
SELECT case_id, regexp_replace(upper(case_id), '[ \t]', '', 'g') AS folded_id,
       count(*) OVER (PARTITION BY folded_id) AS variant_count,
       bool_or(stored) AS is_stored, count(*) FILTER (NOT stored) AS raw_rows
FROM ids
GROUP BY case_id
QUALIFY variant_count > 1 AND folded_id != ''
