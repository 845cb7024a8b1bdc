-- Each chain's flag after all logged writes.
SELECT harvest_id, set_spec, done, update_seq AS last_update_seq
FROM (SELECT * FROM set_updates UNION ALL BY NAME SELECT * FROM set_status)
QUALIFY row_number() OVER (
    PARTITION BY harvest_id, set_spec ORDER BY update_seq DESC NULLS LAST
) = 1
