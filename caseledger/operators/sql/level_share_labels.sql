-- uses enriched_log
, cells AS (
    SELECT p.program_id, c.cohort, s.month_idx,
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
),
long AS (
    SELECT program_id, cohort, month_idx, n, 'observed' AS level, k1 AS k FROM cells
    UNION ALL SELECT program_id, cohort, month_idx, n, 'assisted', k2 FROM cells
    UNION ALL SELECT program_id, cohort, month_idx, n, 'under_half', k3 FROM cells
    UNION ALL SELECT program_id, cohort, month_idx, n, 'over_half', k4 FROM cells
    UNION ALL SELECT program_id, cohort, month_idx, n, 'fully_performed', k5 FROM cells
)
SELECT program_id, cohort, CAST(month_idx AS INTEGER) AS month_idx, level,
       CASE WHEN n = 0 THEN '0%' ELSE printf('%.1f', k / n * 100) || '%' END AS label
FROM long
