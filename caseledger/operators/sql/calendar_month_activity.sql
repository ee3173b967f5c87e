-- uses enriched_log
SELECT program_id, resident, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n,
       count(*) FILTER (WHERE level = 'REALIZADO TOTAL SOB SUPERVISÃO') AS n_full
FROM cur WHERE event_date IS NOT NULL AND resident IS NOT NULL
GROUP BY ALL
