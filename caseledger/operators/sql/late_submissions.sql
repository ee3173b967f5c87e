-- uses enriched_log
SELECT program_id, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE CAST(first_submitted_at AS DATE) - event_date > 30) AS n_late,
       CAST(max(CAST(first_submitted_at AS DATE) - event_date) AS INTEGER) AS max_delay
FROM cur WHERE event_date IS NOT NULL
GROUP BY ALL
