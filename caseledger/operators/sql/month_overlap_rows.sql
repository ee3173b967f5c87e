-- uses enriched_log
, prev AS (
    SELECT make_date(CAST(year(pm) - CASE WHEN month(pm) < 3 THEN 1 ELSE 0 END AS BIGINT), 3, 1) AS period_start,
           last_day(pm) AS period_end,
           CAST(last_day(pm) - INTERVAL 1 MONTH AS DATE) AS month_floor
    FROM (SELECT CAST(report_month - INTERVAL 1 MONTH AS DATE) AS pm FROM params)
)
SELECT c.response_id, c.program_id, c.resident, c.event_date
FROM cur c, period p, prev q
WHERE c.event_date >= p.period_start AND c.event_date <= p.period_end AND c.event_date > p.month_floor
  AND c.event_date >= q.period_start AND c.event_date <= q.period_end AND c.event_date > q.month_floor
