-- Each delivery once, with its trimmed identifier, its paper id and the day of its datestamp.
SELECT
    *,
    nullif(trim(oai_identifier, E' \t\r\n'), '') AS identifier,
    regexp_replace(identifier, '^oai:[^:]+:', '') AS paper_id,
    try_cast(regexp_extract(datestamp, '^[ \t\r\n]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS stamp_day
FROM (SELECT DISTINCT * FROM harvested_records)
