-- uses: deliveries, delivered_papers
WITH checked AS (
    SELECT
        delivery_id,
        raw.harvest_id,
        NOT raw.deleted AS live,
        identifier IS NULL AS no_identifier,
        stamp_day IS NULL AS bad_datestamp,
        live AND paper.title IS NULL AS no_title,
        live AND trim(coalesce(raw.authors, ''), E' \t\r\n') = '' AS no_authors,
        live AND len(paper.categories) = 0 AS no_categories,
        live AND paper.abstract_text IS NULL AS no_abstract,
        live AND len(paper.versions) = 0 AS no_versions,
        live AND list_bool_or([v.submission_date IS NULL FOR v IN paper.versions])
            AS bad_version_date,
        live AND list_bool_or([v.vno IS DISTINCT FROM 'v' || place FOR v, place IN raw.versions])
            AS bad_version_numbers
    FROM deliveries AS raw JOIN delivered_papers AS paper USING (delivery_id)
)
SELECT delivery_id, problem, harvest_id
FROM (
    UNPIVOT checked ON COLUMNS (* EXCLUDE (delivery_id, harvest_id, live))
    INTO NAME problem VALUE found
)
WHERE found
