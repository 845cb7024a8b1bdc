-- uses: deliveries
SELECT
    base_url,
    count(*) AS n_deliveries,
    count(days_behind) AS n_outdated,
    avg(days_behind) AS mean_days_behind,
    max(days_behind)::INTEGER AS max_days_behind
FROM (
    SELECT own.delivery_id, own.harvest_id, max(newer.stamp_day - own.stamp_day) AS days_behind
    FROM deliveries AS own
    LEFT JOIN deliveries AS newer
        ON newer.identifier = own.identifier
        AND newer.delivery_id < own.delivery_id
        AND newer.stamp_day > own.stamp_day
    WHERE own.identifier IS NOT NULL AND own.stamp_day IS NOT NULL
    GROUP BY own.delivery_id, own.harvest_id
)
JOIN harvest_runs USING (harvest_id)
GROUP BY base_url
