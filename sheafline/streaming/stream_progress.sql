-- uses: counted_pages
WITH unbroken AS (
    SELECT *
    FROM counted_pages
    WHERE page_seq >= 0
    QUALIFY page_seq = row_number() OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq) - 1
),
sized AS (
    SELECT * REPLACE (first_value(size IGNORE NULLS) OVER in_order AS expected)
    FROM unbroken
    WINDOW in_order AS (PARTITION BY harvest_id, set_spec ORDER BY page_seq)
),
labelled AS (
    SELECT
        * EXCLUDE (seen),
        sum(if(size = expected, coalesce(n_records, 0), 0))
            OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq)::BIGINT AS total,
        CASE
            WHEN size IS NULL THEN 'retry'
            WHEN size <> expected THEN 'drift'
            WHEN token IS NOT NULL THEN 'continue'
            WHEN total = expected THEN 'complete'
            ELSE 'short'
        END AS outcome
    FROM sized
)
SELECT harvest_id, set_spec, page_seq, outcome, total AS seen, expected
FROM labelled
QUALIFY page_seq <= coalesce(
    min(page_seq) FILTER (outcome IN ('drift', 'complete'))
        OVER (PARTITION BY harvest_id, set_spec),
    page_seq
)
