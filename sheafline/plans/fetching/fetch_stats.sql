-- uses: counted_attempts
WITH requests AS (
    SELECT
        harvest_id,
        set_spec,
        bool_or(http_status = 200) AS ok,
        count(*) FILTER (attempt > 1) AS retries,
        sum(coalesce(elapsed_ms, 0) + if(http_status <> 200, 5000 * attempt, 0)) AS time_ms
    FROM counted_attempts
    GROUP BY harvest_id, set_spec, page_seq
)
SELECT
    harvest_id,
    set_spec,
    count(*) AS n_requests,
    count(*) FILTER (ok) AS n_ok,
    sum(retries)::BIGINT AS n_retries,
    sum(time_ms)::BIGINT AS total_ms,
    max(time_ms)::BIGINT AS max_ms
FROM requests
GROUP BY harvest_id, set_spec
