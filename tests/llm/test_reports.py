"""Tests comparing each report with a brute-force reference on sample, edge-case and empty data."""

import zlib
from collections import Counter

import pytest

from sheafline.llm import jobs
from sheafline.registry import load_sql_definition
from tests.llm import plain
from tests.llm.corpus import read_rows
from tests.support.compare import assert_same_rows, run_sql


def read_document_texts(corpus_dir):
    return read_rows(corpus_dir, "documents", "doc_id", "text")


def assert_row_prefixes_equal(rows, expected):
    """Assert that the rows match the expected rows, ignoring extra trailing columns."""
    n_columns = len(expected[0]) if expected else None
    assert_same_rows([tuple(row)[:n_columns] for row in rows], expected)


def test_shards(spark, any_corpus):
    rows = jobs.shard_documents(spark, any_corpus, max_bytes=100_000).collect()
    assert_row_prefixes_equal(rows, read_rows(any_corpus, "documents", "doc_id"))
    for shard, n_rows in Counter(row.shard for row in rows).items():
        assert (
            n_rows == 1
            or sum(row.n_bytes for row in rows if row.shard == shard) <= 100_000
        )


def test_licenses(spark, any_corpus):
    rows = jobs.license_report(spark, any_corpus).collect()
    assert_row_prefixes_equal(
        rows,
        [
            (n, *plain.license_names(text))
            for n, text in read_document_texts(any_corpus)
        ],
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)


def test_toxicity(spark, any_corpus):
    rows = jobs.toxicity_report(spark, any_corpus).collect()
    holdout_flags = [
        (doc_id, None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in read_document_texts(any_corpus)
    ]
    assert_row_prefixes_equal(rows, holdout_flags)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_archives(spark, any_corpus):
    expected = plain.build_archive_index(
        read_rows(any_corpus, "pages", "page_id", "html")
    )
    assert_row_prefixes_equal(jobs.archive_pages(spark, any_corpus).collect(), expected)


def test_secrets(spark, any_corpus):
    rows = jobs.secret_report(spark, any_corpus).collect()
    assert_row_prefixes_equal(
        rows,
        [(n, *plain.rule_secrets(text)) for n, text in read_document_texts(any_corpus)],
    )


def test_near_duplicates(spark, any_corpus):
    rows = jobs.near_duplicate_groups(spark, any_corpus).collect()
    assert_row_prefixes_equal(
        rows, plain.jaccard_groups(read_document_texts(any_corpus), 4, 85)
    )


def test_repeated_passages(spark, any_corpus):
    deduplicated = plain.remove_repeated_ngrams(read_document_texts(any_corpus), 35)
    expected = [(*counts, plain.sha256(text)) for *counts, text in deduplicated]
    assert_row_prefixes_equal(
        jobs.repeated_passage_report(spark, any_corpus).collect(), expected
    )


def test_quality(spark, any_corpus):
    rows = jobs.quality_report(spark, any_corpus).collect()
    expected = [
        (doc_id, *plain.quality_signals(text))
        for doc_id, text in read_document_texts(any_corpus)
    ]
    assert_row_prefixes_equal(rows, expected)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept is False or not row.base_failed


def test_contamination(spark, any_corpus):
    items = [text for (text,) in read_rows(any_corpus, "benchmark", "text") if text]
    exact_match_flags = [
        (
            doc_id,
            any(plain.letters_of(item) in plain.letters_of(text) for item in items),
        )
        for doc_id, text in read_document_texts(any_corpus)
    ]
    assert_row_prefixes_equal(
        jobs.contamination_report(spark, any_corpus).collect(), exact_match_flags
    )


def test_tokens(spark, any_corpus):
    expected = []
    for doc_id, text in read_document_texts(any_corpus):
        ids = plain.token_ids(text or "")
        digests = plain.sha256(" ".join(map(str, ids))), plain.sha256(text or "")
        expected.append((doc_id, len(ids), *digests))
    assert_row_prefixes_equal(jobs.token_report(spark, any_corpus).collect(), expected)


@pytest.mark.parametrize(
    "job",
    [jobs.archive_pages, jobs.near_duplicate_groups, jobs.repeated_passage_report],
    ids=lambda job: job.__name__,
)
def test_report_matches_sql_definition(spark, job, sample_dir):
    assert_same_rows(
        job(spark, sample_dir), run_sql(load_sql_definition(job), sample_dir)
    )
