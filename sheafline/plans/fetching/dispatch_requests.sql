-- uses: envelopes
WITH checked AS (
    SELECT
        *,
        coalesce(token_object ->> 'value', '') AS token,
        ['from', 'identifier', 'metadataPrefix', 'resumptionToken', 'set', 'until', 'verb']
            AS known,
        CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN NOT list_has_all(known, json_keys(parameters)) THEN 'unknown_parameter'
            ELSE 'ready'
        END AS status
    FROM envelopes
    WHERE queue_name = 'requests'
),
sent AS (
    SELECT message_id, name, if(name = 'resumptionToken', token, parameters ->> name) AS setting
    FROM (SELECT *, unnest(known) AS name FROM checked)
    WHERE token = '' OR name IN ('resumptionToken', 'verb')
),
queries AS (
    SELECT
        message_id,
        '?' || string_agg(
            name || '=' || replace(url_encode(setting), '%20', '+'), '&' ORDER BY name
        ) AS query
    FROM sent
    WHERE setting <> ''
    GROUP BY message_id
)
SELECT
    message_id,
    harvest_id,
    status,
    CASE WHEN status = 'ready' THEN nullif(referrer ->> 'request_type', '') END AS request_type,
    CASE WHEN status = 'ready' THEN concat(referrer ->> 'base_url', query) END AS url
FROM checked LEFT JOIN queries USING (message_id)
