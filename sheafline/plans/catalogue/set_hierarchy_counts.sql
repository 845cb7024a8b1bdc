WITH levels AS (
    SELECT *, string_split(set_spec, ':') AS parts, generate_subscripts(parts, 1) AS level
    FROM stored_papers
)
SELECT
    array_to_string(parts[:level], ':') AS set_spec,
    level::INTEGER - 1 AS depth,
    count(*) FILTER (level = len(parts)) AS direct_papers,
    count(DISTINCT paper_id) AS total_papers
FROM levels
GROUP BY 1, 2
