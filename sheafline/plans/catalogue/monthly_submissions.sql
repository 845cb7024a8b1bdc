-- uses: version_dates
WITH months AS (
    SELECT
        category,
        date_trunc('month', submitted)::DATE AS month_start,
        count(*) FILTER (version_num = 1) AS new_papers,
        count(*) FILTER (version_num > 1) AS revisions
    FROM (SELECT *, unnest(list_distinct(labels)) AS category FROM version_dates)
    WHERE version_num >= 1
    GROUP BY ALL
)
SELECT
    *,
    sum(new_papers) OVER (PARTITION BY category ORDER BY month_start)::BIGINT AS papers_to_date
FROM months
