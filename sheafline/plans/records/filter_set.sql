SELECT DISTINCT
    delivery_id, harvest_id, set_spec, oai_identifier, datestamp, set_specs, deleted, title
FROM harvested_records
WHERE len([spec FOR spec IN set_specs IF spec = 'lumic' OR starts_with(spec, 'lumic:')]) > 0
