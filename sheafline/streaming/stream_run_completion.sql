-- uses: done_flags
SELECT harvest_id, count(*) AS n_sets, count(*) FILTER (done) AS n_done, bool_and(done) AS all_done
FROM done_flags
GROUP BY harvest_id
