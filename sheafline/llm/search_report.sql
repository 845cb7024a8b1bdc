WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, terms, len(terms) AS n
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents)
    WHERE len(terms) > 0
), totals AS (
    SELECT count(*) AS n_docs, sum(n) AS n_terms FROM docs
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), postings AS (
    SELECT doc, doc_id, n, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc, doc_id, n, unnest(terms) AS term FROM docs)
    WHERE term IN (SELECT term FROM asked)
    GROUP BY doc, doc_id, n, term
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (100 - 50 + 50 * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM asked JOIN postings USING (term), totals
    GROUP BY item_id, doc, doc_id
)
SELECT item_id, doc_id, score,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank
FROM scored
WHERE score > 0
QUALIFY rank <= 50
