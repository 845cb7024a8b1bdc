WITH pages AS (
    SELECT
        *,
        arg_max({token: next_token, at_us: epoch_us(logged_at)}, page_seq)
            FILTER (next_token <> '' AND list_size <> 0)
            OVER (
                PARTITION BY harvest_id, set_spec ORDER BY page_seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS issued
    FROM (SELECT DISTINCT * FROM page_log)
),
uses AS (
    SELECT *, (epoch_us(logged_at) - issued.at_us) // 1000000 AS age_s
    FROM pages
    WHERE request_token = issued.token AND epoch_us(logged_at) >= issued.at_us
)
SELECT
    base_url,
    count(*) AS n_uses,
    count(*) FILTER (error_code = 'badResumptionToken') AS n_refused,
    max(age_s) FILTER (page_status = 'ok') AS oldest_accepted_s,
    min(age_s) FILTER (error_code = 'badResumptionToken') AS youngest_refused_s
FROM uses JOIN harvest_runs USING (harvest_id)
GROUP BY base_url
