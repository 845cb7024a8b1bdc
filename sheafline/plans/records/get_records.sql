-- uses: deliveries
SELECT
    delivery_id, harvest_id, set_spec, identifier AS oai_identifier, datestamp, deleted,
    title, authors, categories, abstract
FROM deliveries
WHERE identifier IN (SELECT trim(asked.oai_identifier, E' \t\r\n') FROM record_lookups AS asked)
