-- The current row of each paper, with its non-blank authors and categories.
-- uses: stored
SELECT
    *,
    [a FOR a IN authors IF trim(a, E' \t\r\n') <> ''] AS names,
    [c FOR c IN categories IF trim(c, E' \t\r\n') <> ''] AS labels
FROM stored
QUALIFY row_number() OVER (
    PARTITION BY paper_id ORDER BY publish_date DESC NULLS LAST, set_spec
) = 1
