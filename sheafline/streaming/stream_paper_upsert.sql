-- uses: newest_deliveries
SELECT
    paper_id, set_spec, delivery_id,
    title, publish_date, authors, categories, abstract_text, versions
FROM newest_deliveries
WHERE NOT deleted
