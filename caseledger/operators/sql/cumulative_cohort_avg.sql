-- uses enriched_log
, heads AS (
    SELECT p.program_id, c.cohort,
           (SELECT count(DISTINCT resident) FROM e WHERE e.program_id = p.program_id AND e.cohort = c.cohort AND e.active) AS h
    FROM (SELECT DISTINCT program_id FROM e) p CROSS JOIN cohorts c
),
counts AS (
    SELECT p.program_id, s.month_idx, s.month_name, c.cohort,
           (SELECT count(*) FROM e WHERE e.program_id = p.program_id AND e.cohort = c.cohort AND e.active
                                   AND e.event_date <= s.cutoff) AS n
    FROM (SELECT DISTINCT program_id FROM e) p CROSS JOIN spine s CROSS JOIN cohorts c
),
joined AS (
    SELECT k.program_id, k.month_idx, k.month_name, k.cohort, k.n, h.h
    FROM counts k JOIN heads h ON h.program_id = k.program_id AND h.cohort = k.cohort
)
SELECT program_id, CAST(month_idx AS INTEGER) AS month_idx, month_name,
       CAST(max(CASE WHEN cohort = 'r1' AND h > 0 THEN printf('%.1f', n / h) END) AS DOUBLE) AS r1,
       CAST(max(CASE WHEN cohort = 'r2' AND h > 0 THEN printf('%.1f', n / h) END) AS DOUBLE) AS r2,
       CAST(max(CASE WHEN cohort = 'r3' AND h > 0 THEN printf('%.1f', n / h) END) AS DOUBLE) AS r3,
       CASE WHEN sum(h) > 0 THEN CAST(printf('%.1f', sum(n) / sum(h)) AS DOUBLE) END AS pooled
FROM joined
GROUP BY program_id, month_idx, month_name
