-- uses enriched_log
SELECT response_id, program_id, first_submitted_at, resident, event_date, specialty, level, cohort, dropped_out
FROM e
