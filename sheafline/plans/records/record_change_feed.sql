-- uses: deliveries
SELECT
    own.delivery_id,
    own.set_spec,
    own.identifier AS oai_identifier,
    base.delivery_id AS base_delivery_id,
    CASE
        WHEN base.stamp_day > coalesce(own.stamp_day, DATE '-infinity') THEN 'stale'
        WHEN own.deleted AND base.deleted THEN 'unchanged'
        WHEN own.deleted THEN 'deleted'
        WHEN base.delivery_id IS NULL THEN 'new'
        WHEN base.deleted THEN 'restored'
        WHEN (own.title, own.authors, own.categories, own.abstract, own.versions)
            IS NOT DISTINCT FROM
            (base.title, base.authors, base.categories, base.abstract, base.versions)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM deliveries AS own
LEFT JOIN deliveries AS base
    ON base.identifier = own.identifier
    AND base.set_spec = own.set_spec
    AND base.delivery_id < own.delivery_id
WHERE own.identifier IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY own.delivery_id ORDER BY base.stamp_day DESC NULLS LAST, base.delivery_id DESC
) = 1
