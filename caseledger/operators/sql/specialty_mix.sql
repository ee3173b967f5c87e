-- uses enriched_log
, busy AS (
    SELECT program_id, resident, count(*) AS k FROM e
    WHERE active AND in_month AND resident IS NOT NULL GROUP BY program_id, resident
),
ranked AS (
    SELECT program_id, resident,
           CAST(row_number() OVER (PARTITION BY program_id ORDER BY k DESC, resident) AS INTEGER) AS resident_position
    FROM busy
),
firsts AS (
    SELECT program_id, specialty, min(first_submitted_at) AS first_at FROM e GROUP BY program_id, specialty
),
tie AS (
    SELECT f.program_id, f.specialty, f.first_at, min(e.response_id) AS first_id
    FROM firsts f JOIN e ON e.program_id = f.program_id AND e.specialty IS NOT DISTINCT FROM f.specialty
                        AND e.first_submitted_at = f.first_at
    GROUP BY ALL
),
categories AS (
    SELECT program_id, specialty,
           CAST(row_number() OVER (PARTITION BY program_id ORDER BY first_at, first_id) AS INTEGER) AS category_position
    FROM tie
)
SELECT r.program_id, r.resident, c.specialty,
       CAST(count(e.response_id) AS BIGINT) AS n,
       r.resident_position, c.category_position,
       replace(replace(r.resident, ' de', ''), ' ', chr(10)) AS label
FROM ranked r JOIN categories c ON c.program_id = r.program_id
LEFT JOIN e ON e.program_id = r.program_id AND e.resident = r.resident AND e.specialty = c.specialty
           AND e.active AND e.in_month
GROUP BY r.program_id, r.resident, c.specialty, r.resident_position, c.category_position
