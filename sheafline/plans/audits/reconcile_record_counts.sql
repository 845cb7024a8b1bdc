-- uses: deliveries, runs
WITH logged AS (
    SELECT DISTINCT harvest_id, set_spec, page_seq, coalesce(n_records, 0)::BIGINT AS n_logged
    FROM page_log
),
compared AS (
    SELECT harvest_id, set_spec, page_seq, n_logged, count(delivery_id) AS n_kept
    FROM logged FULL JOIN deliveries USING (harvest_id, set_spec, page_seq)
    GROUP BY ALL
)
SELECT
    harvest_id,
    set_spec,
    page_seq,
    CASE
        WHEN n_logged IS NULL THEN 'unlogged'
        WHEN n_kept < n_logged THEN 'missing_records'
        ELSE 'extra_records'
    END AS finding,
    n_logged,
    n_kept
FROM compared JOIN runs USING (harvest_id)
WHERE metadata_prefix = 'eprintRaw' AND n_kept IS DISTINCT FROM n_logged
