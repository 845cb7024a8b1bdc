-- uses: current_papers, version_dates
WITH intervals AS (
    SELECT paper_id, (epoch_us(later.submitted) - epoch_us(earlier.submitted)) / 86400e6 AS length
    FROM version_dates AS earlier JOIN version_dates AS later USING (paper_id)
    WHERE later.version_num::BIGINT - earlier.version_num = 1
)
SELECT
    labels[1] AS category,
    count(DISTINCT paper_id) AS n_papers,
    count(DISTINCT paper_id) FILTER (length IS NOT NULL) AS n_revised,
    count(length) AS n_intervals,
    list(length ORDER BY length NULLS LAST)[(n_intervals + 1) // 2] AS median_days,
    list(length ORDER BY length NULLS LAST)[(9 * n_intervals + 9) // 10] AS p90_days
FROM current_papers LEFT JOIN intervals USING (paper_id)
WHERE category IS NOT NULL
GROUP BY category
