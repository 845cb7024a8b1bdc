-- uses: delivered_papers
WITH numbered AS (
    SELECT *, generate_subscripts(versions, 1)::INTEGER AS place, unnest(versions) AS v
    FROM delivered_papers
    WHERE paper_id IS NOT NULL AND NOT deleted
)
SELECT
    delivery_id,
    place - 1 AS version_pos,
    paper_id,
    v.version_num,
    v.submission_date,
    place = len(versions) AS is_last
FROM numbered
