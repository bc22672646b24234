WITH counts AS (
    SELECT region_name, charge_year, charge_month, count(*) AS case_count
    FROM {{labelled_facts}}
    WHERE charge_year IS NOT NULL AND charge_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.case_count, 0) AS prior_count,
       (this.case_count - earlier.case_count) / earlier.case_count AS growth,
       (sum(this.case_count) OVER (
           PARTITION BY this.region_name, this.charge_year ORDER BY this.charge_month
       ))::BIGINT AS year_to_date
FROM counts AS this LEFT JOIN counts AS earlier
  ON earlier.region_name IS NOT DISTINCT FROM this.region_name
 AND earlier.charge_year = this.charge_year - 1 AND earlier.charge_month = this.charge_month
