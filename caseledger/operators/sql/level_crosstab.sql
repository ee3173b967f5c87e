-- uses enriched_log
, firsts AS (
    SELECT program_id, resident, min(first_submitted_at) AS first_seen_at
    FROM e WHERE active AND resident IS NOT NULL GROUP BY program_id, resident
),
tie AS (
    SELECT f.program_id, f.resident, f.first_seen_at, min(e.response_id) AS first_id
    FROM firsts f JOIN e ON e.program_id = f.program_id AND e.resident = f.resident AND e.first_submitted_at = f.first_seen_at
    GROUP BY ALL
),
act AS (
    SELECT program_id, resident,
           CAST(row_number() OVER (PARTITION BY program_id ORDER BY first_seen_at, first_id) AS INTEGER) AS position
    FROM tie
)
SELECT a.program_id, a.resident, a.position,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'OBSERVEI') AS BIGINT) AS observed,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'AUXILIEI') AS BIGINT) AS assisted,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MENOS DE 50%') AS BIGINT) AS under_half,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZEI MAIS DE 50%') AS BIGINT) AS over_half,
       CAST(count(e.response_id) FILTER (WHERE e.level = 'REALIZADO TOTAL SOB SUPERVISÃO') AS BIGINT) AS fully_performed
FROM act a LEFT JOIN e ON e.program_id = a.program_id AND e.resident = a.resident AND e.in_month
GROUP BY a.program_id, a.resident, a.position
