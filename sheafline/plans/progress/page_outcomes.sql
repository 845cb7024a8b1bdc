-- uses: judged_pages
SELECT harvest_id, set_spec, page_seq, outcome, seen, expected FROM judged_pages
