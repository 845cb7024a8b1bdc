-- uses: counted_pages
SELECT harvest_id, set_spec, page_seq, expected, (size = expected) IS TRUE AS counted, seen
FROM counted_pages
