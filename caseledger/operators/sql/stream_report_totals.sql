-- uses enriched_log
, months AS (
    SELECT CAST(d AS DATE) AS report_month FROM generate_series(DATE '2019-03-01', DATE '2025-02-01', INTERVAL 1 MONTH) t(d)
),
periods AS (
    SELECT report_month,
           make_date(CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END AS BIGINT), 3, 1) AS s,
           last_day(report_month) AS t
    FROM months
)
SELECT p.program_id, m.report_month,
       (SELECT count(*) FROM cur c WHERE c.program_id = p.program_id AND c.resident IS NOT NULL
                                   AND c.event_date >= m.s AND c.event_date <= m.t) AS n
FROM programs p CROSS JOIN periods m
