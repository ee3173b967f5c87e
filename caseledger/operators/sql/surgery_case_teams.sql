-- uses enriched_log
SELECT program_id, record_no, event_date, count(*) AS n_responses, count(DISTINCT resident) AS team_size,
       count(DISTINCT specialty) AS n_specialties
FROM cur WHERE regexp_full_match(record_no, '[0-9]{7}') AND event_date IS NOT NULL
GROUP BY ALL
