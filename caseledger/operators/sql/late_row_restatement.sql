-- uses enriched_log
, cutoff AS (
    SELECT CAST(period_end + INTERVAL 5 DAY AS TIMESTAMP) AS t FROM period
),
as_of_versions AS (
    SELECT s.*, row_number() OVER (PARTITION BY response_id ORDER BY submitted_at DESC) AS version_rank
    FROM surgery_log s, cutoff WHERE s.submitted_at < cutoff.t
),
as_of_rows AS (
    SELECT v.program_id, v.resident, v.surgery_date FROM as_of_versions v WHERE version_rank = 1
),
as_of_dated AS (
    SELECT a.program_id, a.resident,
           CASE WHEN regexp_full_match(a.surgery_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})')
                THEN try_cast(
                    CASE WHEN length(regexp_extract(a.surgery_date, '/([0-9]+)$', 1)) = 2
                         THEN '20' || regexp_extract(a.surgery_date, '/([0-9]+)$', 1)
                         ELSE regexp_extract(a.surgery_date, '/([0-9]+)$', 1) END
                    || '-' || lpad(regexp_extract(a.surgery_date, '^[0-9]+/([0-9]+)/', 1), 2, '0')
                    || '-' || lpad(regexp_extract(a.surgery_date, '^([0-9]+)/', 1), 2, '0') AS DATE)
           END AS event_date
    FROM as_of_rows a
),
totals AS (
    SELECT p.program_id,
           (SELECT count(*) FROM as_of_dated a, period q WHERE a.program_id = p.program_id AND a.resident IS NOT NULL
              AND a.event_date >= q.period_start AND a.event_date <= q.period_end) AS as_of_total,
           (SELECT count(*) FROM e WHERE e.program_id = p.program_id AND e.resident IS NOT NULL) AS final_total
    FROM programs p
)
SELECT program_id, as_of_total, final_total, final_total - as_of_total AS delta FROM totals
