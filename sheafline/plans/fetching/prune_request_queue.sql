-- uses: envelopes, done_flags
SELECT
    message_id,
    harvest_id,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN (parameters ->> 'verb') = 'ListRecords' AND EXISTS (
            FROM done_flags AS flag
            WHERE flag.harvest_id = message.harvest_id
                AND flag.set_spec = coalesce(parameters ->> 'set', '')
                AND flag.done
        ) THEN 'set_done'
        WHEN (parameters ->> 'verb') = 'ListRecords' AND EXISTS (
            FROM page_log AS page
            WHERE page.harvest_id = message.harvest_id
                AND page.set_spec = coalesce(parameters ->> 'set', '')
                AND coalesce(page.request_token, '') = coalesce(token_object ->> 'value', '')
                AND page.next_token <> ''
                AND page.list_size <> 0
        ) THEN 'answered'
        WHEN message_id > min(message_id) OVER (PARTITION BY harvest_id, payload) THEN 'duplicate'
        ELSE 'keep'
    END AS verdict
FROM envelopes AS message
WHERE queue_name = 'requests'
