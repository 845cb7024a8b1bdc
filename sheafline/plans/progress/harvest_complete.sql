-- uses: done_flags
WITH counted AS (
    SELECT
        harvest_id,
        (SELECT count(*) FROM done_flags WHERE harvest_id = run.harvest_id) AS n_sets,
        (SELECT count(*) FROM done_flags WHERE harvest_id = run.harvest_id AND done) AS n_done,
        (SELECT count(DISTINCT message_id) FROM request_queue WHERE harvest_id = run.harvest_id)
        + (SELECT count(DISTINCT message_id) FROM parser_queue WHERE harvest_id = run.harvest_id)
            AS backlog
    FROM harvest_runs AS run
)
SELECT *, n_sets > 0 AND n_done = n_sets AND backlog = 0 AS finished FROM counted
