-- uses: deliveries
SELECT identifier AS oai_identifier, delivery_id, stamp_day, deleted, title
FROM deliveries
WHERE identifier IS NOT NULL
    AND stamp_day >= DATE '2024-01-01'
    AND len([spec FOR spec IN set_specs IF spec = 'lumic' OR starts_with(spec, 'lumic:')]) > 0
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY stamp_day DESC, delivery_id DESC) = 1
