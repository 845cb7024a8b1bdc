-- uses: deliveries, runs, chain_states
SELECT
    last.base_url,
    last.set_spec,
    last.identifier AS oai_identifier,
    last.delivery_id AS last_delivery_id,
    first(
        later.harvest_id ORDER BY
        later.from_day NULLS FIRST,
        coalesce(later.from_day, later.until_day) IS NOT NULL,
        later.harvest_id DESC
    ) AS missed_by
FROM (
    SELECT deliveries.*, base_url
    FROM deliveries JOIN runs USING (harvest_id)
    WHERE identifier IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY base_url, set_spec, identifier)
) AS last
JOIN (SELECT * FROM chain_states JOIN runs USING (harvest_id)) AS later USING (base_url, set_spec)
WHERE NOT last.deleted
    AND later.state = 'complete'
    AND later.metadata_prefix = 'eprintRaw'
    AND later.start_day > make_timestamp(epoch_us(last.fetched_at))::DATE
    AND coalesce(later.until_day, later.start_day) >= later.start_day
    AND (
        coalesce(later.from_day, last.stamp_day) <= last.stamp_day
        OR coalesce(later.from_day, later.until_day) IS NULL
    )
    AND later.expected = (
        SELECT count(DISTINCT kept.identifier)
        FROM deliveries AS kept
        WHERE kept.harvest_id = later.harvest_id
            AND kept.set_spec = later.set_spec
            AND kept.page_seq <= later.last_page_seq
    )
GROUP BY ALL
