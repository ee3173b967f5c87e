-- uses enriched_log
, heads AS (
    SELECT program_id, cohort, count(DISTINCT resident) AS headcount, count(*) AS n_rows
    FROM e WHERE active AND cohort IS NOT NULL GROUP BY program_id, cohort
)
SELECT program_id, cohort, headcount, n_rows / headcount AS avg_ytd,
       CAST(rank() OVER (PARTITION BY cohort ORDER BY n_rows / headcount DESC) AS INTEGER) AS rank,
       CAST(count(*) OVER (PARTITION BY cohort) AS INTEGER) AS n_programs
FROM heads
