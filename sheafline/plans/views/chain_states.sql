-- Where each logged or registered chain stands.
-- uses: judged_pages, done_flags
SELECT
    harvest_id,
    set_spec,
    coalesce(last(outcome ORDER BY page_seq), 'pending') AS state,
    count(page_seq) AS n_pages,
    coalesce(last(seen ORDER BY page_seq), 0) AS seen,
    last(expected ORDER BY page_seq) AS expected,
    max(page_seq) AS last_page_seq,
    last(list_cursor ORDER BY page_seq) AS last_cursor,
    last(token ORDER BY page_seq) AS last_token,
    last(token ORDER BY page_seq) FILTER (outcome = 'continue') AS resume_token
FROM judged_pages FULL JOIN done_flags USING (harvest_id, set_spec)
GROUP BY harvest_id, set_spec
