SELECT * FROM dim_demographic ORDER BY demographic_key LIMIT 20
