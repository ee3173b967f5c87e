-- uses enriched_log
, unmatched AS (
    SELECT c.program_id, c.resident, count(*) AS n
    FROM cur c
    WHERE c.resident IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM residents r WHERE r.program_id = c.program_id AND r.name = c.resident)
    GROUP BY ALL
),
roster_names AS (
    SELECT DISTINCT program_id, name FROM residents WHERE name IS NOT NULL
),
-- norm(x): NFC form, trimmed, inner white space runs made one space, lower case.  The class lists the
-- characters Unicode counts as white space, since the regex \s of this dialect covers ASCII only.
keyed_log AS (
    SELECT program_id, resident, n,
           lower(regexp_replace(regexp_replace(nfc_normalize(resident),
               '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
               '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS k
    FROM unmatched
),
keyed_roster AS (
    SELECT program_id, name AS roster_name,
           lower(regexp_replace(regexp_replace(nfc_normalize(name),
               '^[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
               '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS k
    FROM roster_names
),
pairs AS (
    SELECT l.program_id, l.resident, r.roster_name, l.n
    FROM keyed_log l JOIN keyed_roster r ON r.program_id = l.program_id AND r.k = l.k
)
SELECT program_id, resident, roster_name, n,
       CAST(count(*) OVER (PARTITION BY program_id, resident) AS INTEGER) AS n_candidates
FROM pairs
