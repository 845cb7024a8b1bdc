-- Each current paper with each of its different authors.
-- uses: current_papers
SELECT
    paper_id,
    publish_date,
    labels,
    names[1] AS first_author,
    len(list_distinct(names)) AS n_authors,
    unnest(list_distinct(names)) AS author
FROM current_papers
