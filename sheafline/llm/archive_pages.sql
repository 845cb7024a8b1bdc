SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM (
    SELECT
        page_id,
        payload,
        max(page_id) OVER (PARTITION BY payload) AS original,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
