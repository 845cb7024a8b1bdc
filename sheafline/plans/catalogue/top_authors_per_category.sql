-- uses: authorships
SELECT
    category,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, author)::INTEGER AS place,
    author,
    count(*) AS n_papers
FROM (SELECT author, unnest(list_distinct(labels)) AS category FROM authorships)
GROUP BY category, author
QUALIFY place <= 10
