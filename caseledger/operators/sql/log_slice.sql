-- uses enriched_log
SELECT response_id, program_id, resident, event_date, specialty, level, cohort, dropped_out
FROM e WHERE cohort = 'r2' AND level = 'REALIZADO TOTAL SOB SUPERVISÃO'
