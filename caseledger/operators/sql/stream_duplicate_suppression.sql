SELECT DISTINCT response_id, submitted_at, program_id, resident, surgery_date, specialty, level
FROM surgery_log
