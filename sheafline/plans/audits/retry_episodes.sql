-- uses: counted_pages
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY harvest_id, set_spec ORDER BY page_seq)
            - row_number() OVER (PARTITION BY harvest_id, set_spec, size IS NULL ORDER BY page_seq)
            AS stretch,
        max(page_seq) OVER (PARTITION BY harvest_id, set_spec) AS chain_end
    FROM counted_pages
)
SELECT
    harvest_id,
    set_spec,
    min(page_seq) AS first_page_seq,
    max(page_seq) AS last_page_seq,
    count(*) AS n_pages,
    count(*) FILTER (page_status = 'ok') AS n_ok,
    make_timestamp(epoch_us(min(logged_at))) AS first_logged_at,
    make_timestamp(epoch_us(max(logged_at))) AS last_logged_at,
    max(page_seq) < max(chain_end) AS recovered
FROM numbered
WHERE size IS NULL
GROUP BY harvest_id, set_spec, stretch
