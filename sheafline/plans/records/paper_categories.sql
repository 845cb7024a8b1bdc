-- uses: delivered_papers
SELECT
    delivery_id,
    generate_subscripts(categories, 1)::INTEGER - 1 AS category_pos,
    paper_id,
    unnest(categories) AS category
FROM delivered_papers
WHERE paper_id IS NOT NULL AND NOT deleted
