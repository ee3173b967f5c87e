-- uses enriched_log
SELECT p.program_id, CAST(count(e.response_id) AS BIGINT) AS n
FROM programs p LEFT JOIN e ON e.program_id = p.program_id AND e.resident IS NOT NULL AND e.in_month
GROUP BY p.program_id
