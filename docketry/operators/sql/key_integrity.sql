SELECT '$name' AS dimension_name,
       count(d.${name}_key) AS matched_rows,
       count(*) FILTER (f.${name}_key IS NULL) AS null_rows,
       count(f.${name}_key) FILTER (d.${name}_key IS NULL) AS dangling_rows,
       count(DISTINCT f.${name}_key) FILTER (d.${name}_key IS NULL) AS dangling_keys,
       (SELECT count(*) FROM dim_$name) AS member_count,
       (SELECT count(*) FROM dim_$name ANTI JOIN fact_cases USING (${name}_key)) AS unused_members
FROM fact_cases AS f LEFT JOIN dim_$name AS d ON d.${name}_key = f.${name}_key
