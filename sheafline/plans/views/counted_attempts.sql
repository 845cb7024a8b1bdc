-- The allowed tries of each request, up to its first success.
SELECT *
FROM (SELECT DISTINCT * FROM fetch_attempts WHERE attempt BETWEEN 1 AND 5)
QUALIFY attempt <= coalesce(
    min(attempt) FILTER (http_status = 200) OVER (PARTITION BY harvest_id, set_spec, page_seq), 5
)
