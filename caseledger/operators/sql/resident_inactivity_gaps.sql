-- uses enriched_log
, days AS (
    SELECT DISTINCT program_id, resident, event_date FROM cur WHERE resident IS NOT NULL AND event_date IS NOT NULL
),
gaps AS (
    SELECT program_id, resident, event_date,
           lag(event_date) OVER (PARTITION BY program_id, resident ORDER BY event_date) AS prev
    FROM days
),
best AS (
    SELECT program_id, resident, count(*) AS n_days,
           arg_min(struct_pack(g := event_date - prev, s := prev, e := event_date), (-(event_date - prev), prev))
               FILTER (WHERE prev IS NOT NULL) AS b
    FROM gaps GROUP BY program_id, resident
)
SELECT program_id, resident, n_days, CAST(b.g AS INTEGER) AS gap_days, b.s AS gap_start, b.e AS gap_end FROM best
