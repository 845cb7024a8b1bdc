-- uses: counted_pages
SELECT harvest_id, set_spec, page_seq, expected, list_size, list_size - expected AS size_change
FROM counted_pages
WHERE size <> expected
