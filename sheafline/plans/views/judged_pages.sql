-- The pages of each chain up to its end, with their outcomes.
-- uses: counted_pages
WITH labelled AS (
    SELECT
        *,
        CASE
            WHEN size IS NULL THEN 'retry'
            WHEN size <> expected THEN 'drift'
            WHEN token IS NOT NULL THEN 'continue'
            WHEN seen = expected THEN 'complete'
            ELSE 'short'
        END AS outcome
    FROM counted_pages
)
SELECT *
FROM labelled
QUALIFY page_seq <= coalesce(
    min(page_seq) FILTER (outcome IN ('drift', 'complete'))
        OVER (PARTITION BY harvest_id, set_spec),
    page_seq
)
