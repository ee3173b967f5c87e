-- uses enriched_log
SELECT response_id, program_id, submitted_at, first_submitted_at, email, resident, patient_name, record_no,
       surgery_date, event_date, specialty, procedure, diagnosis, level, notes, studied
FROM cur
