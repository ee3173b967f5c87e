-- uses enriched_log
, flags AS (
    SELECT c.response_id, c.program_id,
           c.event_date IS NULL AS bad_date,
           coalesce(c.specialty NOT IN ('PEDIÁTRICA', 'COLUNA', 'OMBRO E COTOVELO', 'MÃO', 'QUADRIL', 'JOELHO',
                    'PÉ E TORNOZELO', 'TRAUMA', 'RECONSTRUÇÃO E ALONGAMENTO', 'TUMOR', 'PLANTÃO'), true) AS unknown_specialty,
           coalesce(c.level NOT IN ('OBSERVEI', 'AUXILIEI', 'REALIZEI MENOS DE 50%', 'REALIZEI MAIS DE 50%',
                    'REALIZADO TOTAL SOB SUPERVISÃO'), true) AS unknown_level,
           c.resident IS NULL OR NOT EXISTS (
               SELECT 1 FROM residents r WHERE r.program_id = c.program_id AND r.name = c.resident) AS unknown_resident,
           NOT coalesce(regexp_full_match(c.record_no, '[0-9]{7}'), false) AS bad_record
    FROM cur c
)
SELECT *, CAST(bad_date::INT + unknown_specialty::INT + unknown_level::INT + unknown_resident::INT + bad_record::INT
               AS INTEGER) AS n_issues
FROM flags
WHERE bad_date OR unknown_specialty OR unknown_level OR unknown_resident OR bad_record
