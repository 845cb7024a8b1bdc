-- uses: counted_pages
WITH pages AS (
    SELECT
        *,
        coalesce(request_token, '') AS sent,
        token IS NOT NULL AND size IS NOT NULL AS advances
    FROM counted_pages
),
checked AS (
    SELECT
        page.harvest_id,
        page.set_spec,
        page.page_seq,
        page.sent <> CASE
            WHEN page.page_seq = 0 THEN ''
            WHEN previous.advances THEN previous.token
            ELSE previous.sent
        END AS token_break,
        EXISTS (
            FROM pages AS earlier
            WHERE earlier.harvest_id = page.harvest_id
                AND earlier.set_spec = page.set_spec
                AND earlier.page_seq <= page.page_seq
                AND earlier.sent = page.token
        ) AS token_loop,
        previous.advances
            AND page.list_cursor <> previous.list_cursor + coalesce(previous.n_records, 0)
            AS cursor_jump
    FROM pages AS page
    LEFT JOIN pages AS previous
        ON previous.harvest_id = page.harvest_id
        AND previous.set_spec = page.set_spec
        AND previous.page_seq = page.page_seq - 1
)
SELECT harvest_id, set_spec, page_seq, finding
FROM (UNPIVOT checked ON token_break, token_loop, cursor_jump INTO NAME finding VALUE found)
WHERE found
