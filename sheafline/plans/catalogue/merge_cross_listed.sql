-- uses: current_papers
WITH copies AS (
    SELECT paper_id, list({spec: set_spec, day: publish_date} ORDER BY set_spec) AS copies
    FROM stored_papers
    GROUP BY paper_id
)
SELECT
    paper_id,
    [c.spec FOR c IN copies] AS set_specs,
    [c.spec FOR c IN copies IF c.day IS DISTINCT FROM publish_date] AS outdated_sets,
    title,
    publish_date,
    authors,
    categories,
    abstract_text,
    versions
FROM current_papers JOIN copies USING (paper_id)
