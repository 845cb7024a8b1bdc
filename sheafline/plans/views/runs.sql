-- The runs with their defaults filled in and their bounds as days.
SELECT
    harvest_id,
    base_url,
    started_at,
    coalesce(nullif(metadata_prefix, ''), 'eprintRaw') AS metadata_prefix,
    nullif(from_date, '') AS from_date,
    nullif(until_date, '') AS until_date,
    try_cast(regexp_extract(from_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS from_day,
    try_cast(regexp_extract(until_date, '^[ \t\r\n]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS until_day,
    make_timestamp(epoch_us(started_at))::DATE AS start_day
FROM harvest_runs
