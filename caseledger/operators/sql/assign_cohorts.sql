-- uses enriched_log
SELECT roster_id, program_id, name, entry_date, cohort, dropout_marked FROM banded
