-- uses enriched_log
, heads AS (
    SELECT program_id, cohort, count(DISTINCT resident) AS headcount
    FROM e WHERE active AND cohort IS NOT NULL GROUP BY program_id, cohort
)
SELECT m.program_id, m.cohort, m.n, CAST(coalesce(h.headcount, 0) AS BIGINT) AS headcount,
       CASE WHEN coalesce(h.headcount, 0) > 0 THEN round_even(m.n / h.headcount * 10, 0) / 10 END AS average
FROM (SELECT program_id, cohort, count(*) AS n FROM e WHERE in_month AND cohort IS NOT NULL GROUP BY program_id, cohort) m
LEFT JOIN heads h ON h.program_id = m.program_id AND h.cohort = m.cohort
