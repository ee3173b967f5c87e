WITH v AS (
    SELECT request_id,
           make_date(CAST(right(month_text, 4) AS BIGINT), CAST(split_part(month_text, '/', 1) AS BIGINT), 1) AS report_month
    FROM report_requests
    WHERE regexp_full_match(month_text, '(0?[1-9]|1[0-2])/[0-9]{4}') AND right(month_text, 4) <> '0000'
)
SELECT request_id, report_month,
       make_date(CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END AS BIGINT), 3, 1) AS period_start,
       last_day(report_month) AS period_end,
       CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END AS VARCHAR) || '/' ||
       CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END + 1 AS VARCHAR) AS year_label,
       CAST(((month(report_month) + 9) % 12) + 1 AS INTEGER) AS n_months
FROM v
