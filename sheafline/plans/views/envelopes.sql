-- Each message of either queue once, with the levels of its envelope.
WITH messages AS (
    SELECT 'requests' AS queue_name, * FROM request_queue
    UNION
    SELECT 'parser', * FROM parser_queue
)
SELECT
    queue_name,
    message_id,
    harvest_id,
    payload,
    try_cast(payload AS JSON) AS envelope,
    try_cast(envelope ->> 'referrer' AS JSON) AS referrer,
    try_cast(referrer ->> 'parameters' AS JSON) AS parameters,
    try_cast(referrer ->> 'resumptionToken' AS JSON) AS token_object,
    coalesce(json_type(parameters) = 'OBJECT', false) AS readable
FROM messages
