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
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'PEDIÁTRICA') AS BIGINT) AS pediatric,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'COLUNA') AS BIGINT) AS spine,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'OMBRO E COTOVELO') AS BIGINT) AS shoulder_elbow,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'MÃO') AS BIGINT) AS hand,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'QUADRIL') AS BIGINT) AS hip,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'JOELHO') AS BIGINT) AS knee,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'PÉ E TORNOZELO') AS BIGINT) AS foot_ankle,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'TRAUMA') AS BIGINT) AS trauma,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'RECONSTRUÇÃO E ALONGAMENTO') AS BIGINT) AS reconstruction,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'TUMOR') AS BIGINT) AS tumor,
       CAST(count(e.response_id) FILTER (WHERE e.specialty = 'PLANTÃO') AS BIGINT) AS on_call
FROM act a LEFT JOIN e ON e.program_id = a.program_id AND e.resident = a.resident AND e.in_month
GROUP BY a.program_id, a.resident, a.position
