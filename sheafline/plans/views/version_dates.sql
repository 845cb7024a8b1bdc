-- The earliest date of each numbered version of each current paper.
-- uses: current_papers
SELECT paper_id, labels, v.version_num, min(v.submission_date) AS submitted
FROM (SELECT paper_id, labels, unnest(versions) AS v FROM current_papers)
WHERE v.version_num IS NOT NULL AND v.submission_date IS NOT NULL
GROUP BY ALL
