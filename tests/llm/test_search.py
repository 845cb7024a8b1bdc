"""Tests for range maximum queries, best-first top-k search and ranking against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import jobs, search
from sheafline.llm.range_maxima import ImpactLists, SparseTables
from sheafline.registry import load_sql_definition
from tests.llm.corpus import make_df, random_text, write_corpus
from tests.support.compare import assert_same_rows, run_sql

POSTING_LIST = st.dictionaries(st.integers(0, 30), st.integers(0, 4), min_size=1)


def build_impact_lists(posting_lists):
    """Build ImpactLists from {document position: impact} dicts, which must be longest first."""
    positions, impacts = zip(
        *(posting for postings in posting_lists for posting in sorted(postings.items()))
    )
    return ImpactLists(
        np.array(list(map(len, posting_lists))), np.array(positions), np.array(impacts)
    )


def test_sparse_tables_return_max_for_every_range():
    sizes = np.array([33, 32, 16, 9, 4, 4, 3, 2, 1, 1])
    values = np.random.default_rng(0).permutation(sizes.sum())
    ranges = [
        (start, end)
        for offset, size in zip(np.cumsum(sizes) - sizes, sizes, strict=True)
        for start in range(offset, offset + size)
        for end in range(start + 1, offset + size + 1)
    ]
    actual = SparseTables(values, sizes).highest(*np.array(ranges).T)
    assert actual.tolist() == [values[start:end].max() for start, end in ranges]


@given(
    st.lists(POSTING_LIST, min_size=3, max_size=3), st.integers(1, 6), st.integers(1, 5)
)
@settings(deadline=None, database=None, max_examples=300)
def test_search_matches_brute_force_scoring(posting_lists, k, min_score):
    posting_lists, queries = sorted(posting_lists, key=len, reverse=True), [
        [0, 1, 2],
        [1],
        [2, 0],
    ]
    query_terms = np.concatenate(queries)
    query_sizes = np.array(list(map(len, queries)))
    hits = build_impact_lists(posting_lists).search(
        query_terms, query_sizes, np.full(3, min_score), k
    )
    for query_id, query in enumerate(queries):
        scores = [
            (-sum(posting_lists[term].get(pos, 0) for term in query), pos)
            for pos in range(31)
        ]
        query_mask = hits.query == query_id
        expected = sorted(entry for entry in scores if -entry[0] >= min_score)[:k]
        assert (
            list(zip(-hits.score[query_mask], hits.place[query_mask], strict=True))
            == expected
        )


def test_upper_bounds_prune_most_documents():
    rng = np.random.default_rng(1)
    posting_lists = [
        dict(zip(rng.choice(20_000, size, False), rng.integers(1, 10**8 // size, size)))
        for size in (20_000, 5000, 400, 60)
    ]
    impact_lists = build_impact_lists(posting_lists)
    assert (
        len(impact_lists.search(np.arange(4), np.array([4]), np.array([1]), 10).score)
        == 10
    )
    assert impact_lists.n_scored < 200


def test_search_report_matches_sql_definition(spark, any_corpus):
    expected = run_sql(load_sql_definition(jobs.search_report), any_corpus)
    assert_same_rows(jobs.search_report(spark, any_corpus), expected)


def test_results_are_independent_of_shard_wave_and_block_sizes(
    spark, tmp_path, monkeypatch
):
    overrides = {"_SHARD_BYTES": 3000, "_BLOCK_TERMS": 60, "_WAVE_GROWTH": 4}
    for name, value in overrides.items():
        monkeypatch.setattr(search, name, value)
    # A third of the documents are duplicates, so the last ranks depend on tie-breaking by ID.
    texts = [random_text(40, i if i % 3 else "copied") for i in range(600)]
    docs = list(zip(random.Random(0).sample(range(600), 600), texts, strict=True))
    queries = [
        (i, random_text(30, seed)) for i, seed in enumerate(["copied", 1, 2, "new"])
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[*queries, (None, random_text(3000, 0))]
    )
    expected = run_sql(load_sql_definition(jobs.search_report), corpus_dir)
    assert_same_rows(jobs.search_report(spark, corpus_dir, str(tmp_path)), expected)
    assert (
        search.read_index(spark, f"{tmp_path}/search_index")
        .where("term IS NULL")
        .count()
        > 30
    )


def test_saved_index_can_be_loaded_and_queried(spark, tmp_path):
    docs_df = make_df(
        spark, [(3, "Ab ab, cd"), (None, "ab"), (1, "AB"), (2, "Äb"), (4, None)]
    )
    search.build_index(docs_df, str(tmp_path))
    queries_df = make_df(
        spark, [(7, "aB"), (7, "unknown ab"), (8, "äb"), (9, None)], "benchmark"
    )
    hits_df = search.search(
        search.read_index(spark, str(tmp_path)), queries_df, k=2
    ).orderBy("rank")
    assert [hit[:3] for hit in hits_df.collect()] == [(7, 1, 1), (7, 2, None)]


def test_bm25_rejects_out_of_range_parameters():
    with pytest.raises(ValueError, match="out of range"):
        search.Bm25(b_percent=101)
