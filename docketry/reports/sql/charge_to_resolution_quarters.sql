WITH days AS (SELECT charge_date AS charged, resolution_date AS resolved FROM {{labelled_facts}})
SELECT year(charged)::INT AS charge_year, quarter(charged)::INT AS charge_quarter,
       year(resolved)::INT AS resolution_year, quarter(resolved)::INT AS resolution_quarter,
       count(*) AS case_count,
       count(*) / sum(count(*)) OVER (PARTITION BY year(charged), quarter(charged)) AS case_share
FROM days
GROUP BY year(charged), quarter(charged), year(resolved), quarter(resolved)
