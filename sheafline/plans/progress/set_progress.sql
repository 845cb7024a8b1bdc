-- uses: chain_states
SELECT harvest_id, set_spec, state, n_pages, seen, expected, last_cursor, last_token
FROM chain_states
