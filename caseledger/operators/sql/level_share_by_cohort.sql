-- uses enriched_log
, cells AS (
    SELECT p.program_id, c.cohort, s.month_idx, s.month_name,
           count(e.response_id) AS n,
           count(e.response_id) FILTER (WHERE e.level = 'OBSERVEI') AS k1,
           count(e.response_id) FILTER (WHERE e.level = 'AUXILIEI') AS k2,
           count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MENOS DE 50%') AS k3,
           count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MAIS DE 50%') AS k4,
           count(e.response_id) FILTER (WHERE e.level = 'REALIZADO TOTAL SOB SUPERVISÃO') AS k5
    FROM programs p CROSS JOIN cohorts c CROSS JOIN spine s
    LEFT JOIN e ON e.program_id = p.program_id AND e.cohort = c.cohort AND e.active
               AND e.event_date >= s.window_start AND e.event_date <= s.window_end
    GROUP BY ALL
)
SELECT program_id, cohort, CAST(month_idx AS INTEGER) AS month_idx, month_name, CAST(n AS BIGINT) AS n,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(printf('%.1f', k1 / n * 100) AS DOUBLE) END AS observed,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(printf('%.1f', k2 / n * 100) AS DOUBLE) END AS assisted,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(printf('%.1f', k3 / n * 100) AS DOUBLE) END AS under_half,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(printf('%.1f', k4 / n * 100) AS DOUBLE) END AS over_half,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(printf('%.1f', k5 / n * 100) AS DOUBLE) END AS fully_performed
FROM cells
