-- uses: deliveries
SELECT
    harvest_id,
    base_url,
    n_attempts,
    n_failed_attempts,
    n_pages,
    n_bad_pages,
    n_deliveries,
    n_deleted,
    n_identifiers,
    floor((epoch_us(last_attempt_at) - epoch_us(started_at)) / 1e6)::BIGINT AS duration_s
FROM
    harvest_runs AS run,
    LATERAL (
        SELECT
            count(*) AS n_attempts,
            count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_failed_attempts,
            max(tries.started_at) AS last_attempt_at
        FROM (SELECT DISTINCT * FROM fetch_attempts) AS tries
        WHERE harvest_id = run.harvest_id
    ),
    LATERAL (
        SELECT count(*) AS n_pages, count(*) FILTER (page_status <> 'ok') AS n_bad_pages
        FROM (SELECT DISTINCT * FROM page_log)
        WHERE harvest_id = run.harvest_id
    ),
    LATERAL (
        SELECT
            count(*) AS n_deliveries,
            count(*) FILTER (deleted) AS n_deleted,
            count(DISTINCT identifier) AS n_identifiers
        FROM deliveries
        WHERE harvest_id = run.harvest_id
    )
