-- uses: deliveries
SELECT delivery_id, harvest_id, set_spec, oai_identifier, stamp_day, deleted, title
FROM deliveries
WHERE stamp_day BETWEEN DATE '2024-03-01' AND DATE '2024-09-30'
