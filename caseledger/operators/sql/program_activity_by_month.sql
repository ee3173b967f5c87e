-- uses enriched_log
SELECT program_id, CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS n,
       count(DISTINCT resident) AS residents, count(DISTINCT record_no) AS records,
       count(*) FILTER (WHERE level = 'REALIZADO TOTAL SOB SUPERVISÃO') / count(*) AS full_share
FROM cur WHERE event_date IS NOT NULL
GROUP BY ALL
