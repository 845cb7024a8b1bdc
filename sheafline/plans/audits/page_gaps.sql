SELECT
    harvest_id,
    set_spec,
    lag(page_seq, 1, -1) OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq) + 1
        AS first_missing,
    page_seq - 1 AS last_missing,
    page_seq - first_missing AS n_missing
FROM (SELECT DISTINCT * FROM page_log)
WHERE page_seq >= 0
QUALIFY n_missing > 0
