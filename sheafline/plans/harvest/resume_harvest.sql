-- uses: chain_states, runs
SELECT
    harvest_id,
    set_spec,
    state AS reason,
    base_url,
    metadata_prefix,
    from_date,
    until_date,
    resume_token AS token,
    seen AS current_size,
    coalesce(expected, -1) AS complete_size
FROM chain_states JOIN runs USING (harvest_id)
WHERE state NOT IN ('complete', 'drift')
