-- uses enriched_log
, firsts AS (
    SELECT program_id, resident, max(cohort) AS cohort, min(first_submitted_at) AS first_seen_at
    FROM e WHERE active AND resident IS NOT NULL GROUP BY program_id, resident
),
tie AS (
    SELECT f.program_id, f.resident, f.cohort, f.first_seen_at, min(e.response_id) AS first_id
    FROM firsts f JOIN e ON e.program_id = f.program_id AND e.resident = f.resident AND e.first_submitted_at = f.first_seen_at
    GROUP BY ALL
)
SELECT program_id, resident, cohort, first_seen_at,
       CAST(row_number() OVER (PARTITION BY program_id ORDER BY first_seen_at, first_id) AS INTEGER) AS position
FROM tie
