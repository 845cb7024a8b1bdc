"""Tests comparing the Jaccard similarity join and passage deduplication with brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheafline.llm import jaccard, parcels, repeats
from sheafline.llm.jaccard import (
    JaccardSimilarity,
    find_similar_groups,
    find_similar_pairs,
)
from sheafline.llm.substrings import remove_repeated_passages, find_repeated_intervals
from tests.llm import plain
from tests.llm.corpus import apply_random_edits, make_df, random_text
from tests.support.compare import assert_same_rows


@pytest.fixture
def n_verified(monkeypatch):
    """Record the number of candidate pairs verified at each step of the join."""
    verify_pairs, counts = jaccard._verified, []

    def record_pair_count(pairs, *args):
        counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", record_pair_count)
    return counts


def assert_duplicate_groups(spark, texts, similarity):
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    actual = (
        find_similar_groups(make_df(spark, rows), similarity)
        .drop("component_size")
        .collect()
    )
    expected = plain.jaccard_groups(rows, similarity.shingle_words, similarity.percent)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "similarity",
    [JaccardSimilarity(4, 85), JaccardSimilarity(1, 70, n_orders=4)],
    ids=str,
)
def test_no_false_negatives_near_similarity_threshold(spark, monkeypatch, similarity):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard, "_TILE", 8)
    rng = random.Random(3)
    clustered = [
        apply_random_edits(random_text(90, n % 4), rng.randrange(5), n)
        for n in range(300)
    ]
    chain = [random_text(100, "chain")]
    for step in range(40):
        chain.append(apply_random_edits(chain[-1], rng.choice([1, 1, 2, 3]), step))
    small_vocab = [" ".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(200)]
    near_threshold = [random_text(size + 3, "edge") for size in (100, 85, 72, 61)]
    assert_duplicate_groups(
        spark, [*clustered, *chain, *small_vocab, *near_threshold], similarity
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, monkeypatch, n_verified
):
    monkeypatch.setattr(jaccard, "_DENSE", 0)
    header = random_text(25, "header")
    near_duplicates = [
        apply_random_edits(random_text(110, "original"), 1 + n % 2, n)
        for n in range(400)
    ]
    shared_header_texts = [f"{header} {random_text(10, seed)}" for seed in range(400)]
    assert_duplicate_groups(
        spark, near_duplicates + shared_header_texts, JaccardSimilarity(4, 85)
    )
    assert sum(n_verified) < 6 * len(near_duplicates)


def test_additional_orderings_prune_candidates_without_losing_matches(
    spark, monkeypatch
):
    with_column_once = jaccard.with_column_once
    n_compared = []

    def record_pair_count(pairs, *args):
        n_compared.append(pairs.count())
        return with_column_once(pairs, *args)

    monkeypatch.setattr(jaccard, "with_column_once", record_pair_count)
    monkeypatch.setattr(
        jaccard, "_may_link", lambda _: F.col("a.group") != F.col("b.group")
    )
    docs = make_df(
        spark,
        [
            (n, apply_random_edits(random_text(40, n % 60), n % 5, n))
            for n in range(180)
        ],
    )
    matches = [
        find_similar_pairs(docs, JaccardSimilarity(1, 80, n_orders)).collect()
        for n_orders in (1, 3)
    ]
    assert_same_rows(*matches)
    assert 0 < len(matches[0]) <= n_compared[1] < n_compared[0] / 2


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(
        dict.fromkeys(
            apply_random_edits(random_text(90, n % 3), n % 4, n) for n in range(90)
        )
    )
    shingles = [set(plain.word_ngrams(text.split(), 5)) for text in texts]
    expected = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    docs = make_df(spark, enumerate([*texts, *texts, None, ""]))
    assert_same_rows(find_similar_pairs(docs).collect(), expected)


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 1024), (6, 4)], ids=["one hop", "three hops"]
)
def test_removes_repeated_windows_across_many_blocks(
    spark, monkeypatch, window, fan_out
):
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 800)
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    rng = random.Random(8)
    passages = [random_text(size, size) for size in range(3, 15)]
    texts = [
        "\n".join(
            rng.choice([rng.choice(passages), f"own{n}-{i}"]) for i in range(n % 9)
        )
        for n in range(300)
    ]
    rows = list(enumerate([*texts, "a b c d e f x a b c d e f", "z " * 7, "y " * 6]))
    deduplicated = remove_repeated_passages(make_df(spark, rows), window).collect()
    actual = [
        (doc_id, *counts, " ".join(text.split()))
        for doc_id, _, *counts, text in deduplicated
    ]
    assert_same_rows(actual, plain.remove_repeated_ngrams(rows, window))


def test_router_limits_fan_out_with_millions_of_destinations():
    router = parcels.ShuffleRouter(12_000_000, width=2, n_tasks=8)
    rng = np.random.default_rng(1)
    records = parcels.build_records(
        rng.integers(router.n_stations, size=10**6), np.arange(10**6)
    )
    rows = router.send(records, sender=77)
    assert len(rows) <= parcels._FAN_OUT
    unpacked = np.hstack(
        [parcels.unpack_records(row["parcel"], 2, row["n_records"]) for row in rows]
    )
    assert (unpacked[:, np.argsort(unpacked[1])] == records).all()


def test_hashes_are_shuffled_once_each_way_in_a_small_corpus(spark):
    intervals_df = find_repeated_intervals(make_df(spark, [(1, "a a")]), window=1)
    plan = intervals_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("FlatMapGroupsInArrow")[2].count("Exchange") == 2


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    docs = make_df(spark, enumerate([" x\ta b c d\ny  z a b", "a b", "c d"]))
    row = remove_repeated_passages(docs, window=2).where("doc_id = 0").first()
    assert (row.intervals, row.text) == ([(1, 5), (7, 9)], " x\ty  z ")
