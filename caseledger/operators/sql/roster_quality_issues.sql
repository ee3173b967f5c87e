-- uses enriched_log
, flags AS (
    SELECT r.roster_id, r.program_id, r.name,
           r.entry_date IS NULL AS bad_entry,
           (SELECT count(*) FROM residents x WHERE x.program_id = r.program_id AND x.name = r.name) > 1 AS duplicate_name,
           coalesce(s.dropout_raw <> 'SIM' AND upper(trim(s.dropout_raw, ' ' || chr(9) || chr(10) || chr(13))) = 'SIM', false)
               AS near_dropout
    FROM roster r JOIN residents s ON s.roster_id = r.roster_id
)
SELECT *, CAST(bad_entry::INT + duplicate_name::INT + near_dropout::INT AS INTEGER) AS n_issues
FROM flags WHERE bad_entry OR duplicate_name OR near_dropout
