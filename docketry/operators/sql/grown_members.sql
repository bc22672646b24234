-- A dimension after taking in $cases, whose run_ts says in which run each case was there.
SELECT $key, $labels, false AS is_new FROM $dimension WHERE $from_stored
UNION ALL
SELECT (SELECT coalesce(max($key), 0) FROM $dimension WHERE $from_stored)
       + row_number() OVER (ORDER BY min(run_ts), $labels), $labels, true
FROM $cases ANTI JOIN (SELECT * FROM $dimension WHERE $from_stored) USING ($labels)
WHERE $is_member
GROUP BY $labels
