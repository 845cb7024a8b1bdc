-- The winning delivery of each paper and set.
-- uses: delivered_papers
SELECT *
FROM delivered_papers
WHERE paper_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY paper_id, set_spec ORDER BY publish_date DESC NULLS LAST, delivery_id DESC
) = 1
