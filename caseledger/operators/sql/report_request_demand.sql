WITH v AS (
    SELECT program_id, requested_at, requested_by,
           make_date(CAST(right(month_text, 4) AS BIGINT), CAST(split_part(month_text, '/', 1) AS BIGINT), 1) AS report_month
    FROM report_requests
    WHERE regexp_full_match(month_text, '(0?[1-9]|1[0-2])/[0-9]{4}') AND right(month_text, 4) <> '0000'
)
SELECT program_id, report_month, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT requested_by) AS requesters,
       CAST(CAST(min(requested_at) AS DATE) - last_day(report_month) AS INTEGER) AS days_after_month
FROM v GROUP BY program_id, report_month
