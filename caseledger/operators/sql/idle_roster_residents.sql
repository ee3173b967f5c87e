-- uses enriched_log
SELECT r.program_id, r.name, r.cohort
FROM resolved r
WHERE NOT r.dropped_out
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.program_id = r.program_id AND e.resident = r.name)
