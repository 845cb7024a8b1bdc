-- uses: chain_states, runs
SELECT
    base_url,
    metadata_prefix,
    set_spec,
    CASE WHEN state = 'complete' THEN least(start_day, until_day) END AS next_from_date,
    CASE WHEN state = 'complete' THEN harvest_id END AS basis_harvest_id
FROM chain_states JOIN runs USING (harvest_id)
WHERE n_pages > 0
QUALIFY row_number() OVER (
    PARTITION BY base_url, metadata_prefix, set_spec
    ORDER BY next_from_date DESC NULLS LAST, harvest_id DESC
) = 1
