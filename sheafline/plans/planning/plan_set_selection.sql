WITH ranked AS (
    SELECT set_spec, row_number() OVER (ORDER BY count(*) DESC, set_spec) AS place
    FROM stored_papers
    GROUP BY set_spec
),
copies AS (
    SELECT
        set_spec,
        place = min(place) OVER (PARTITION BY paper_id) AS is_new,
        count(*) OVER (PARTITION BY paper_id) = 1 AS is_exclusive
    FROM stored_papers JOIN ranked USING (set_spec)
)
SELECT
    set_spec,
    count(*) AS n_papers,
    count(*) FILTER (is_new) AS new_papers,
    count(*) FILTER (is_exclusive) AS exclusive_papers,
    bool_or(is_new) AS needed
FROM copies
GROUP BY set_spec
