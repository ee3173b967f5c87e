-- uses enriched_log
SELECT program_id, resident, count(*) AS n,
       CAST(row_number() OVER (PARTITION BY program_id ORDER BY count(*) DESC, resident) AS INTEGER) AS position
FROM e
WHERE in_month AND resident IS NOT NULL
GROUP BY program_id, resident
