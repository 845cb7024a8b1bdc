-- uses: counted_attempts
SELECT
    harvest_id,
    set_spec,
    page_seq,
    CASE
        WHEN bool_or(http_status = 200) THEN 'ok'
        WHEN max(attempt) < 5 THEN 'open'
        WHEN bool_or(attempt = 5 AND http_status IS NULL) THEN 'transport_error'
        ELSE 'http_error'
    END AS result,
    CASE WHEN result <> 'open' THEN max(attempt) END AS deciding_attempt,
    count(*) AS attempts,
    sum(CASE WHEN http_status <> 200 THEN 5 * attempt ELSE 0 END)::BIGINT AS backoff_s,
    sum(coalesce(elapsed_ms, 0))::BIGINT AS elapsed_ms,
    CASE result WHEN 'open' THEN 'wait' WHEN 'transport_error' THEN 'requeue' ELSE 'parse' END
        AS next_step
FROM counted_attempts
GROUP BY harvest_id, set_spec, page_seq
