-- uses enriched_log
SELECT program_id, name, cohort, dropped_out FROM resolved
