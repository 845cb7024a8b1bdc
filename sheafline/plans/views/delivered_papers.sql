-- Each delivery mapped to the fields of a paper.
-- uses: deliveries
WITH squeezed AS (
    SELECT *, trim(regexp_replace(coalesce(authors, ''), '[ \t\r\n]+', ' ', 'g'), ' ') AS byline
    FROM deliveries
),
-- Separators become line breaks in each stretch that does not end in a closing parenthesis.
marked AS (
    SELECT
        *,
        array_to_string([
            CASE WHEN stretch LIKE '%)' THEN stretch
                ELSE replace(regexp_replace(stretch, '[ ,](and )+', E'\n', 'g'), ',', E'\n')
            END
            FOR stretch IN regexp_extract_all(byline, '[^()]*[()]|[^()]+$')
        ], '') AS lines
    FROM squeezed
)
SELECT
    delivery_id,
    harvest_id,
    paper_id,
    set_spec,
    deleted,
    nullif(trim(regexp_replace(title, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS title,
    stamp_day AS publish_date,
    [
        trim(line, ' ')
        FOR line IN string_split(coalesce(lines, ''), E'\n')
        IF trim(line, ' ') <> ''
    ] AS authors,
    regexp_extract_all(coalesce(categories, ''), '[^ \t\r\n]+') AS categories,
    nullif(trim(abstract, E' \t\r\n'), '') AS abstract_text,
    coalesce([
        {
            version_num: try_cast(regexp_extract(v.vno, '^v(\d{1,9})$', 1) AS INTEGER),
            submission_date: try_strptime(
                regexp_extract(
                    v.vdate, '^[A-Za-z]{3}, (\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) GMT$', 1
                ),
                '%d %b %Y %H:%M:%S'
            )
        }
        FOR v IN versions
    ], []) AS versions
FROM marked
