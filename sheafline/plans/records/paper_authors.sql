-- uses: delivered_papers
SELECT
    delivery_id,
    generate_subscripts(authors, 1)::INTEGER - 1 AS author_pos,
    paper_id,
    unnest(authors) AS author
FROM delivered_papers
WHERE paper_id IS NOT NULL AND NOT deleted
