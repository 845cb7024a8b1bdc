-- uses: authorships
SELECT
    a.author AS author_a,
    b.author AS author_b,
    count(*) AS n_papers,
    sum(1 / (a.n_authors - 1)) AS weight,
    max(a.publish_date) AS last_date
FROM authorships AS a JOIN authorships AS b USING (paper_id)
WHERE a.author < b.author
GROUP BY a.author, b.author
