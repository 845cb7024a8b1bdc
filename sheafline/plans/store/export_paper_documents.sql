-- uses: stored
SELECT
    paper_id,
    set_spec,
    coalesce(title, '') AS title,
    coalesce(publish_date::VARCHAR, '') AS publish_date,
    coalesce([coalesce(author, '') FOR author IN authors], []) AS authors,
    coalesce([coalesce(category, '') FOR category IN categories], []) AS categories,
    coalesce(abstract_text, '') AS abstract_text,
    coalesce([
        {
            version_num: coalesce(v.version_num, 0),
            submission_date: coalesce(strftime(v.submission_date, '%Y-%m-%dT%H:%M:%SZ'), '')
        }
        FOR v IN versions
    ], []) AS versions
FROM stored
