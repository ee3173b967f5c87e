-- uses enriched_log
SELECT p.program_id, c.cohort,
       (SELECT count(*) FROM resolved r WHERE r.program_id = p.program_id AND r.cohort = c.cohort) AS roster_names,
       (SELECT count(*) FROM resolved r WHERE r.program_id = p.program_id AND r.cohort = c.cohort AND r.dropped_out) AS dropouts,
       (SELECT count(*) FROM resolved r WHERE r.program_id = p.program_id AND r.cohort = c.cohort AND NOT r.dropped_out
          AND NOT EXISTS (SELECT 1 FROM e WHERE e.program_id = r.program_id AND e.resident = r.name)) AS idle,
       (SELECT count(DISTINCT resident) FROM e WHERE e.program_id = p.program_id AND e.cohort = c.cohort AND e.active) AS headcount
FROM programs p CROSS JOIN cohorts c
