-- uses enriched_log
, members AS (
    SELECT DISTINCT program_id, cohort, resident FROM e WHERE active AND cohort IS NOT NULL
)
SELECT m.program_id, m.cohort, m.resident, CAST(s.month_idx AS INTEGER) AS month_idx, s.month_name,
       CAST(count(e.response_id) AS BIGINT) AS cum_n
FROM members m CROSS JOIN spine s
LEFT JOIN e ON e.program_id = m.program_id AND e.resident = m.resident AND e.active AND e.event_date <= s.cutoff
GROUP BY ALL
