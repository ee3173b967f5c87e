-- uses enriched_log
SELECT c.program_id, c.resident, count(*) AS n, min(c.event_date) AS first_date, max(c.event_date) AS last_date
FROM cur c
WHERE c.resident IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM residents r WHERE r.program_id = c.program_id AND r.name = c.resident)
GROUP BY ALL
