-- uses enriched_log
, members AS (
    SELECT DISTINCT program_id, resident, cohort FROM e WHERE active AND cohort IS NOT NULL
),
standard AS (
    SELECT unnest(['PEDIÁTRICA', 'COLUNA', 'OMBRO E COTOVELO', 'MÃO', 'QUADRIL', 'JOELHO', 'PÉ E TORNOZELO',
                   'TRAUMA', 'RECONSTRUÇÃO E ALONGAMENTO', 'TUMOR', 'PLANTÃO']) AS specialty
)
SELECT m.program_id, m.resident, m.cohort, s.specialty
FROM members m CROSS JOIN standard s
WHERE NOT EXISTS (
    SELECT 1 FROM e WHERE e.program_id = m.program_id AND e.resident = m.resident AND e.active AND e.specialty = s.specialty
)
