-- uses enriched_log
, firsts AS (
    SELECT program_id, specialty, min(first_submitted_at) AS first_at FROM e GROUP BY program_id, specialty
),
tie AS (
    SELECT f.program_id, f.specialty, f.first_at, min(e.response_id) AS first_id
    FROM firsts f JOIN e ON e.program_id = f.program_id AND e.specialty IS NOT DISTINCT FROM f.specialty
                        AND e.first_submitted_at = f.first_at
    GROUP BY ALL
)
SELECT program_id, specialty,
       CAST(row_number() OVER (PARTITION BY program_id ORDER BY first_at, first_id) AS INTEGER) AS position
FROM tie
