SELECT
    base_url,
    date_trunc('hour', make_timestamp(epoch_us(tries.started_at))) AS hour_start,
    count(*) AS n_attempts,
    count(*) FILTER (http_status = 200) AS n_ok,
    count(*) FILTER (http_status IN (429, 503)) AS n_throttled,
    count(*) FILTER (http_status IS NULL) AS n_transport_errors,
    avg(elapsed_ms) FILTER (http_status = 200) AS mean_ok_ms
FROM (SELECT DISTINCT * FROM fetch_attempts) AS tries JOIN harvest_runs USING (harvest_id)
GROUP BY ALL
