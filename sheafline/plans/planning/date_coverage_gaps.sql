-- uses: chain_states, runs
WITH ranges AS (
    SELECT
        base_url,
        metadata_prefix,
        set_spec,
        coalesce(from_day, DATE '0001-01-01') AS first_day,
        least(start_day, until_day) AS last_day
    FROM chain_states JOIN runs USING (harvest_id)
    WHERE state = 'complete' AND first_day <= last_day
)
SELECT
    base_url,
    metadata_prefix,
    set_spec,
    own.last_day + 1 AS gap_from,
    min(later.first_day) - 1 AS gap_until,
    (gap_until - own.last_day)::INTEGER AS n_days
FROM ranges AS own JOIN ranges AS later USING (base_url, metadata_prefix, set_spec)
WHERE later.last_day > own.last_day
GROUP BY base_url, metadata_prefix, set_spec, own.last_day
HAVING n_days > 0
