-- uses: chain_states, deliveries, runs
SELECT
    chain.harvest_id,
    chain.set_spec,
    expected,
    count(delivery_id) AS n_deliveries,
    count(DISTINCT identifier) AS n_identifiers,
    count(DISTINCT identifier) = expected AS verified
FROM chain_states AS chain
JOIN runs USING (harvest_id)
LEFT JOIN deliveries AS kept
    ON kept.harvest_id = chain.harvest_id
    AND kept.set_spec = chain.set_spec
    AND kept.page_seq <= last_page_seq
WHERE state = 'complete' AND metadata_prefix = 'eprintRaw'
GROUP BY chain.harvest_id, chain.set_spec, expected
