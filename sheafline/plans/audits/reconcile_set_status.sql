-- uses: chain_states, done_flags
SELECT
    harvest_id,
    set_spec,
    CASE
        WHEN done IS NULL THEN 'unregistered'
        WHEN done THEN 'done_without_proof'
        ELSE 'complete_not_marked'
    END AS finding,
    done,
    state = 'complete' AS is_complete
FROM chain_states LEFT JOIN done_flags USING (harvest_id, set_spec)
WHERE done IS DISTINCT FROM is_complete
