WITH tries AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(started_at)) AS moment FROM fetch_attempts
),
marked AS (
    SELECT
        *,
        moment - lag(moment) OVER (PARTITION BY harvest_id ORDER BY moment) > INTERVAL 5 MINUTE
            AS begins
    FROM tries
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY harvest_id ORDER BY moment) AS stretch
    FROM marked
)
SELECT
    harvest_id,
    min(moment) AS first_started_at,
    max(moment) AS last_started_at,
    count(*) AS n_attempts,
    count(*) FILTER (http_status = 200) AS n_ok
FROM numbered
GROUP BY harvest_id, stretch
