WITH paired AS (
    SELECT
        *,
        lag(tries) OVER (PARTITION BY harvest_id ORDER BY started_at, set_spec, page_seq, attempt)
            AS previous
    FROM (SELECT DISTINCT * FROM fetch_attempts) AS tries
)
SELECT
    harvest_id,
    set_spec,
    page_seq,
    attempt,
    (epoch_us(started_at) - epoch_us(previous.started_at)) // 1000
        - coalesce(previous.elapsed_ms, 0) AS pause_ms,
    if(previous.http_status <> 200, 5000 * previous.attempt::BIGINT, 0)
        + if(previous.set_spec = set_spec AND previous.page_seq = page_seq, 0, 15000) AS required_ms
FROM paired
WHERE pause_ms < required_ms
