WITH sized AS (
    SELECT paper_id, set_spec, count(*) OVER (PARTITION BY set_spec) AS papers FROM stored_papers
)
SELECT
    a.set_spec AS set_a,
    b.set_spec AS set_b,
    count(*) AS shared_papers,
    a.papers AS papers_a,
    b.papers AS papers_b,
    count(*) / (a.papers + b.papers - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b USING (paper_id)
WHERE a.set_spec < b.set_spec
GROUP BY a.set_spec, b.set_spec, a.papers, b.papers
