-- uses: newest_deliveries, stored
WITH applied AS (
    SELECT change.*, if(stored.paper_id IS NULL, 'inserted', 'replaced') AS action
    FROM newest_deliveries AS change LEFT JOIN stored USING (paper_id, set_spec)
    WHERE stored.publish_date IS NULL OR stored.publish_date <= change.publish_date
)
SELECT paper_id, set_spec, action, title, publish_date, authors, categories, abstract_text, versions
FROM applied
WHERE NOT deleted
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM stored ANTI JOIN applied USING (paper_id, set_spec)
