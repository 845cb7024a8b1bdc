-- uses: newest_deliveries
SELECT * EXCLUDE (delivery_id, harvest_id, deleted) FROM newest_deliveries WHERE NOT deleted
