-- uses: delivered_papers
SELECT * EXCLUDE (harvest_id, deleted)
FROM delivered_papers
WHERE paper_id IS NOT NULL AND NOT deleted
