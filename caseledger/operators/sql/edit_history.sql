WITH v AS (
    SELECT response_id, count(DISTINCT submitted_at) AS n_versions,
           arg_min_null(level, submitted_at) AS l0, arg_max_null(level, submitted_at) AS l1,
           arg_min_null(specialty, submitted_at) AS s0, arg_max_null(specialty, submitted_at) AS s1,
           arg_min_null(surgery_date, submitted_at) AS d0, arg_max_null(surgery_date, submitted_at) AS d1,
           arg_max(program_id, submitted_at) AS program_id
    FROM surgery_log GROUP BY response_id
)
SELECT response_id, program_id, CAST(n_versions AS INTEGER) AS n_versions,
       l0 IS DISTINCT FROM l1 AS level_changed, s0 IS DISTINCT FROM s1 AS specialty_changed,
       d0 IS DISTINCT FROM d1 AS date_changed
FROM v WHERE n_versions >= 2
