-- uses enriched_log
SELECT p.program_id, c.cohort, CAST(count(DISTINCT e.resident) AS BIGINT) AS headcount
FROM programs p CROSS JOIN cohorts c
LEFT JOIN e ON e.program_id = p.program_id AND e.cohort = c.cohort AND e.active
GROUP BY p.program_id, c.cohort
