-- uses: counted_pages
WITH totalled AS (
    SELECT
        * EXCLUDE (seen),
        coalesce(n_records, 0) AS records,
        expected IS NULL AND (page_status = 'ok' AND token IS NULL OR error_code = 'noRecordsMatch')
            AS whole_list,
        coalesce(sum(n_records) FILTER (size = expected AND token IS NOT NULL) OVER earlier, 0)
            AS total
    FROM counted_pages
    WINDOW earlier AS (
        PARTITION BY harvest_id, set_spec ORDER BY page_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
labelled AS (
    SELECT
        harvest_id,
        set_spec,
        page_seq,
        CASE
            WHEN whole_list THEN 'complete'
            WHEN size IS NULL THEN 'retry'
            WHEN size <> expected THEN 'drift'
            WHEN token IS NOT NULL THEN 'continue'
            WHEN total + records = expected THEN 'complete'
            ELSE 'short'
        END AS outcome,
        (total + if(whole_list OR size = expected, records, 0))::BIGINT AS seen,
        expected
    FROM totalled
)
SELECT *
FROM labelled
QUALIFY page_seq <= coalesce(
    min(page_seq) FILTER (outcome IN ('drift', 'complete'))
        OVER (PARTITION BY harvest_id, set_spec),
    page_seq
)
