-- uses enriched_log
SELECT program_id, resident, max(cohort) AS cohort, count(*) AS n, count(*) FILTER (WHERE in_month) AS n_in_month
FROM e WHERE dropped_out
GROUP BY program_id, resident
