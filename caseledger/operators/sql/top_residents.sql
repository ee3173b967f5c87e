-- uses enriched_log
, ytd AS (
    SELECT program_id, resident, max(cohort) AS cohort, count(*) AS n
    FROM e WHERE active AND resident IS NOT NULL GROUP BY program_id, resident
),
ranked AS (
    SELECT program_id, cohort, resident, n,
           CAST(1 + (SELECT count(*) FROM ytd y2 WHERE y2.program_id = y.program_id AND y2.cohort = y.cohort AND y2.n > y.n)
                AS INTEGER) AS rank
    FROM ytd y WHERE cohort IS NOT NULL
)
SELECT program_id, cohort, resident, n, rank FROM ranked WHERE rank <= 5
