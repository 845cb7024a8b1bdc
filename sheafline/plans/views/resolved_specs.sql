-- Each request specification with its overrides applied.
WITH settings AS (
    SELECT spec_id, unnest(overrides) AS entry, generate_subscripts(overrides, 1) - 1 AS place
    FROM request_specs
),
stops AS (
    SELECT spec_id, min(place)::INTEGER AS bad_pos
    FROM settings
    WHERE coalesce(entry.param, '') NOT IN
        ('verb', 'metadataPrefix', 'set', 'from', 'until', 'identifier', 'resumptionToken')
    GROUP BY spec_id
),
last_settings AS (
    SELECT spec_id, entry.param, arg_max(coalesce(entry.setting, ''), place) AS setting
    FROM settings LEFT JOIN stops USING (spec_id)
    WHERE bad_pos IS NULL OR place < bad_pos
    GROUP BY ALL
),
applied AS (
    SELECT spec_id, map_from_entries(list((param, setting))) AS given
    FROM last_settings
    GROUP BY spec_id
)
SELECT
    spec_id,
    base_url,
    coalesce(nullif(request_type, ''), 'GET') AS request_type,
    nullif(coalesce(given['verb'], 'Identify'), '') AS verb,
    nullif(coalesce(given['metadataPrefix'], 'eprintRaw'), '') AS metadata_prefix,
    nullif(given['set'], '') AS set_spec,
    nullif(given['from'], '') AS from_date,
    nullif(given['until'], '') AS until_date,
    nullif(given['identifier'], '') AS oai_identifier,
    nullif(given['resumptionToken'], '') AS token,
    bad_pos IS NULL AS valid,
    bad_pos
FROM request_specs LEFT JOIN stops USING (spec_id) LEFT JOIN applied USING (spec_id)
