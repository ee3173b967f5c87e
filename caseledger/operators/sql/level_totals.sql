-- uses enriched_log
SELECT p.program_id,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'OBSERVEI') AS BIGINT) AS observed,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'AUXILIEI') AS BIGINT) AS assisted,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MENOS DE 50%') AS BIGINT) AS under_half,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MAIS DE 50%') AS BIGINT) AS over_half,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZADO TOTAL SOB SUPERVISÃO') AS BIGINT) AS fully_performed
FROM programs p LEFT JOIN e ON e.program_id = p.program_id AND e.in_month
GROUP BY p.program_id
