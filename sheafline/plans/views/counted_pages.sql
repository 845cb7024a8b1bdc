-- Each logged page once, with its chain's first size and the records counted up to it.
WITH sized AS (
    SELECT
        *,
        nullif(list_size, 0) AS size,
        nullif(next_token, '') AS token,
        first_value(nullif(list_size, 0) IGNORE NULLS)
            OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq) AS expected
    FROM (SELECT DISTINCT * FROM page_log)
)
SELECT
    *,
    sum(CASE WHEN size = expected THEN coalesce(n_records, 0) ELSE 0 END)
        OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq)::BIGINT AS seen
FROM sized
