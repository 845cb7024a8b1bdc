-- uses: authorships
WITH main AS (
    SELECT author, category AS main_category
    FROM (SELECT author, unnest(list_distinct(labels)) AS category FROM authorships)
    GROUP BY author, category
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, category) = 1
)
SELECT
    author,
    count(*) AS n_papers,
    count(*) FILTER (author = first_author) AS n_first,
    count(*) FILTER (n_authors = 1) AS n_solo,
    min(publish_date) AS first_date,
    max(publish_date) AS last_date,
    main_category
FROM authorships LEFT JOIN main USING (author)
GROUP BY author, main_category
