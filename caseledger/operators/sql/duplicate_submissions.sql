-- uses enriched_log
, grouped AS (
    SELECT program_id, resident, record_no, surgery_date, specialty, level, procedure,
           count(*) AS n_responses,
           arg_min(response_id, (first_submitted_at, response_id)) AS keep_id,
           min(first_submitted_at) AS lo, max(first_submitted_at) AS hi
    FROM cur
    GROUP BY ALL
)
SELECT program_id, keep_id, resident, record_no, surgery_date, n_responses,
       CAST(date_diff('second', lo, hi) AS BIGINT) AS span_seconds
FROM grouped WHERE n_responses >= 2
