SELECT DISTINCT
    harvest_id,
    set_spec,
    page_seq,
    attempt,
    (epoch_us(logged_at) - epoch_us(started_at)) // 1000 - coalesce(elapsed_ms, 0) AS lag_ms,
    page_status
FROM fetch_attempts JOIN page_log USING (harvest_id, set_spec, page_seq)
WHERE http_status = 200 AND epoch_us(logged_at) - epoch_us(started_at) BETWEEN 0 AND 3600000000
