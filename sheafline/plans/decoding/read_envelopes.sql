-- uses: envelopes
WITH counted AS (
    SELECT
        *,
        [
            coalesce(try_cast(regexp_extract(counter, '^[+-]?\d+$') AS BIGINT), 0)
            FOR counter IN [
                token_object ->> 'cursor',
                token_object ->> 'complete_size',
                referrer ->> 'current_size',
                referrer ->> 'complete_size'
            ]
        ] AS counters
    FROM envelopes
    WHERE readable
),
opened AS (
    SELECT
        queue_name,
        message_id,
        nullif(referrer ->> 'base_url', '') AS base_url,
        nullif(referrer ->> 'request_type', '') AS request_type,
        nullif(parameters ->> 'verb', '') AS verb,
        nullif(parameters ->> 'metadataPrefix', '') AS metadata_prefix,
        nullif(parameters ->> 'set', '') AS set_spec,
        nullif(parameters ->> 'from', '') AS from_date,
        nullif(parameters ->> 'until', '') AS until_date,
        nullif(parameters ->> 'identifier', '') AS oai_identifier,
        nullif(token_object ->> 'value', '') AS token,
        counters[1] AS token_cursor,
        counters[2] AS token_size,
        counters[3] AS current_size,
        nullif(counters[4], -1) AS complete_size,
        nullif(envelope ->> 'response', '') AS body
    FROM counted
)
SELECT queue_name, message_id, harvest_id, readable, opened.* EXCLUDE (queue_name, message_id)
FROM envelopes LEFT JOIN opened USING (queue_name, message_id)
