-- uses: chain_states
WITH open_chains AS (
    SELECT
        harvest_id,
        expected,
        greatest(expected - seen, 0) AS records,
        greatest(max(n_records), 1) AS page_size
    FROM chain_states LEFT JOIN page_log USING (harvest_id, set_spec)
    WHERE state NOT IN ('complete', 'drift')
    GROUP BY harvest_id, set_spec, expected, seen
)
SELECT
    harvest_id,
    count(*) AS open_sets,
    count(*) FILTER (expected IS NULL) AS unsized_sets,
    sum(records)::BIGINT AS remaining_records,
    sum(greatest((records + page_size - 1) // page_size, 1))::BIGINT AS remaining_requests,
    15 * remaining_requests AS min_seconds
FROM open_chains
GROUP BY harvest_id
