-- uses: deliveries
WITH daily AS (
    SELECT *
    FROM deliveries
    WHERE identifier IS NOT NULL AND stamp_day IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY identifier, stamp_day)
)
SELECT
    identifier AS oai_identifier,
    stamp_day AS valid_from,
    lead(stamp_day) OVER (PARTITION BY identifier ORDER BY stamp_day) AS valid_to,
    valid_to IS NULL AS is_current,
    delivery_id,
    deleted,
    title,
    categories
FROM daily
