WITH params AS (
    SELECT make_date(CAST(y + 1 AS BIGINT), 2, 1) AS report_month
    FROM range(2019, 2025) t(y)
),
period AS (
    SELECT report_month,
           make_date(CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END AS BIGINT), 3, 1) AS period_start,
           last_day(report_month) AS period_end
    FROM params
),
versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) AS version_rank
    FROM surgery_log
),
cur AS (
    SELECT program_id, resident, level,
           CASE WHEN regexp_full_match(surgery_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})')
                THEN try_cast(
                    CASE WHEN length(regexp_extract(surgery_date, '/([0-9]+)$', 1)) = 2
                         THEN '20' || regexp_extract(surgery_date, '/([0-9]+)$', 1)
                         ELSE regexp_extract(surgery_date, '/([0-9]+)$', 1) END
                    || '-' || lpad(regexp_extract(surgery_date, '^[0-9]+/([0-9]+)/', 1), 2, '0')
                    || '-' || lpad(regexp_extract(surgery_date, '^([0-9]+)/', 1), 2, '0') AS DATE)
           END AS event_date
    FROM versions
    WHERE version_rank = 1
),
roster AS (
    SELECT program_id, name,
           CASE WHEN regexp_full_match(entry_raw, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})')
                THEN try_cast(
                    CASE WHEN length(regexp_extract(entry_raw, '/([0-9]+)$', 1)) = 2
                         THEN '20' || regexp_extract(entry_raw, '/([0-9]+)$', 1)
                         ELSE regexp_extract(entry_raw, '/([0-9]+)$', 1) END
                    || '-' || lpad(regexp_extract(entry_raw, '^[0-9]+/([0-9]+)/', 1), 2, '0')
                    || '-' || lpad(regexp_extract(entry_raw, '^([0-9]+)/', 1), 2, '0') AS DATE)
           END AS entry_date,
           coalesce(dropout_raw = 'SIM', false) AS dropout_marked
    FROM residents
),
banded AS (
    SELECT p.report_month, r.*,
           CASE WHEN r.entry_date >= p.period_start AND r.entry_date <= p.period_end THEN 'r1'
                WHEN r.entry_date >= CAST(p.period_start - INTERVAL 12 MONTH AS DATE) AND r.entry_date < p.period_start THEN 'r2'
                WHEN r.entry_date >= CAST(p.period_start - INTERVAL 24 MONTH AS DATE)
                     AND r.entry_date < CAST(p.period_start - INTERVAL 12 MONTH AS DATE) THEN 'r3'
           END AS cohort
    FROM roster r CROSS JOIN period p
),
winning AS (
    SELECT report_month, program_id, name, max(cohort) AS cohort
    FROM banded WHERE cohort IS NOT NULL
    GROUP BY report_month, program_id, name
),
resolved AS (
    SELECT w.report_month, w.program_id, w.name, w.cohort, bool_or(b.dropout_marked) AS dropped_out
    FROM winning w
    JOIN banded b ON b.report_month = w.report_month AND b.program_id = w.program_id AND b.name = w.name
                 AND b.cohort = w.cohort
    GROUP BY w.report_month, w.program_id, w.name, w.cohort
),
e AS (
    SELECT p.report_month, c.program_id, c.level, r.cohort,
           NOT coalesce(r.dropped_out, false) AS active
    FROM cur c
    JOIN period p ON c.event_date >= p.period_start AND c.event_date <= p.period_end
    LEFT JOIN resolved r ON r.report_month = p.report_month AND r.program_id = c.program_id AND r.name = c.resident
)
SELECT program_id,
       CAST(year(report_month) - 1 AS VARCHAR) || '/' || CAST(year(report_month) AS VARCHAR) AS year_label,
       cohort,
       count(*) AS n,
       count(*) FILTER (WHERE level = 'OBSERVEI') / count(*) AS observed,
       count(*) FILTER (WHERE level = 'AUXILIEI') / count(*) AS assisted,
       count(*) FILTER (WHERE level = 'REALIZEI MENOS DE 50%') / count(*) AS under_half,
       count(*) FILTER (WHERE level = 'REALIZEI MAIS DE 50%') / count(*) AS over_half,
       count(*) FILTER (WHERE level = 'REALIZADO TOTAL SOB SUPERVISÃO') / count(*) AS fully_performed
FROM e
WHERE active AND cohort IS NOT NULL
GROUP BY program_id, report_month, cohort
