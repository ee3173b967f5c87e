WITH params AS (
    SELECT DATE '2023-09-01' AS report_month
),
period AS (
    SELECT report_month,
           make_date(CAST(year(report_month) - CASE WHEN month(report_month) < 3 THEN 1 ELSE 0 END AS BIGINT), 3, 1) AS period_start,
           last_day(report_month) AS period_end,
           CAST(last_day(report_month) - INTERVAL 1 MONTH AS DATE) AS month_floor,
           CAST(((month(report_month) + 9) % 12) + 1 AS INTEGER) AS n_months
    FROM params
),
versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) AS version_rank,
           min(submitted_at) OVER (PARTITION BY response_id) AS first_submitted_at
    FROM surgery_log
),
cur AS (
    SELECT * EXCLUDE (version_rank),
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
    SELECT roster_id, program_id, name,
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
    SELECT r.*,
           CASE WHEN r.entry_date >= p.period_start AND r.entry_date <= p.period_end THEN 'r1'
                WHEN r.entry_date >= CAST(p.period_start - INTERVAL 12 MONTH AS DATE) AND r.entry_date < p.period_start THEN 'r2'
                WHEN r.entry_date >= CAST(p.period_start - INTERVAL 24 MONTH AS DATE)
                     AND r.entry_date < CAST(p.period_start - INTERVAL 12 MONTH AS DATE) THEN 'r3'
           END AS cohort
    FROM roster r CROSS JOIN period p
),
winning AS (
    SELECT program_id, name, max(cohort) AS cohort
    FROM banded WHERE cohort IS NOT NULL
    GROUP BY program_id, name
),
resolved AS (
    SELECT w.program_id, w.name, w.cohort, bool_or(b.dropout_marked) AS dropped_out
    FROM winning w JOIN banded b ON b.program_id = w.program_id AND b.name = w.name AND b.cohort = w.cohort
    GROUP BY w.program_id, w.name, w.cohort
),
e AS (
    SELECT c.response_id, c.program_id, c.first_submitted_at, c.resident, c.event_date, c.specialty, c.level,
           r.cohort, r.dropped_out,
           NOT coalesce(r.dropped_out, false) AS active,
           c.event_date > p.month_floor AS in_month
    FROM cur c
    CROSS JOIN period p
    LEFT JOIN resolved r ON r.program_id = c.program_id AND r.name = c.resident
    WHERE c.event_date >= p.period_start AND c.event_date <= p.period_end
),
spine AS (
    SELECT k AS month_idx,
           CAST(p.period_end - to_months(CAST(p.n_months - 1 - k AS INTEGER)) AS DATE) AS cutoff,
           CAST(p.period_start + to_months(CAST(k AS INTEGER)) AS DATE) AS window_start,
           CAST(p.period_start + to_months(CAST(k + 2 AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS window_end,
           ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro',
            'Outubro', 'Novembro', 'Dezembro'][month(CAST(p.period_start + to_months(CAST(k AS INTEGER)) AS DATE))] AS month_name
    FROM period p, range(0, 12) t(k)
    WHERE k < p.n_months
),
cohorts AS (
    SELECT * FROM (VALUES ('r1'), ('r2'), ('r3')) t(cohort)
)
