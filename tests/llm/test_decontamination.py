"""Tests for passage alignment and detection of edited benchmark items."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheafline.llm import decontamination
from sheafline.llm.alignment import align, compute_lcs_lengths, score_upper_bound
from sheafline.llm.decontamination import LeakRules, find_leaks, flag_contaminated
from tests.llm import plain
from tests.llm.corpus import apply_random_edits, make_df, random_text, read_rows

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def leaks_in(spark, docs, items, **rules):
    """Return the leaks for each (doc_id, text) pair, sorted by descending score."""
    leaks_df = find_leaks(
        make_df(spark, docs), make_df(spark, items, "benchmark"), LeakRules(**rules)
    )
    leaks_by_doc = {doc_id: [] for doc_id, _ in docs}
    rows = leaks_df.selectExpr(
        "key.doc_id", "(score, item_id, first_word, end_word)"
    ).collect()
    for doc_id, leak in sorted(rows, key=lambda row: (-row[1].score, row[1].item_id)):
        leaks_by_doc[doc_id].append(leak)
    return list(leaks_by_doc.values())


def find_passage_leaks(spark, passages, items, **rules):
    """Return each passage's leaks after padding both sides with 20 words found in no item."""
    docs = [(n, "zulu " * 20 + text + " zulu" * 20) for n, text in enumerate(passages)]
    return leaks_in(spark, docs, enumerate(items), **rules)


@pytest.fixture
def passages(monkeypatch):
    """Record the word count of each passage sent to alignment."""
    with_passages = decontamination._with_passages
    word_counts = []

    def record_word_counts(*args):
        passages_df = with_passages(*args)
        word_counts.extend(
            size for (size,) in passages_df.selectExpr("size(passage)").collect()
        )
        return passages_df

    monkeypatch.setattr(decontamination, "_with_passages", record_word_counts)
    return word_counts


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_matches_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert score == plain.alignment_score(item, passage)
    assert score == plain.alignment_score(item, passage[start:end])


@given(
    st.lists(st.integers(0, 7), max_size=20), st.lists(st.integers(0, 5), max_size=20)
)
@settings(deadline=None, database=None, max_examples=1000)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert plain.alignment_score(item, passage) <= score_upper_bound(
        np.array(item), np.array(passage)
    )


def test_upper_bound_prunes_spurious_seed_match():
    item, passage = np.split(np.random.default_rng(0).zipf(1.2, 240), [60])
    passage[90:93] = item[30:33]
    assert score_upper_bound(item, passage) < len(item) < score_upper_bound(item, item)


def test_detects_edited_copies_and_ignores_boilerplate(spark):
    boilerplate = "which of the following statements is true"
    items = [
        f"{boilerplate} {random_text(35, f'item {item_id}')}" for item_id in range(40)
    ]
    leaked = {
        item_id: apply_random_edits(items[item_id], 8, item_id) for item_id in range(30)
    }
    leaked |= {
        30: items[30].upper().replace(" ", " | "),
        31: " ".join(items[31].split()[:28]),
    }
    duplicates = [items[32]] * 300
    negatives = [
        boilerplate,
        " ".join(items[33].split()[10:20]),
        " ".join(items[34].split()[::-1]),
    ] * 20
    passages = [*leaked.values(), *duplicates, *negatives]
    docs = [
        (n, f"{random_text(200, n)} {text} {random_text(50, -n)}")
        for n, text in enumerate(passages)
    ]

    actual = leaks_in(spark, docs, enumerate(items))
    expected = [[item_id] for item_id in leaked] + [[32]] * 300 + [[]] * 60
    assert [[leak.item_id for leak in leaks] for leaks in actual] == expected
    assert actual[30] == [(1.0, 30, 200, 242)]
    assert all(0.6 < leaks[0].score < 1 for leaks in actual[:30])


def test_detects_spans_anywhere_in_long_item(spark):
    item = random_text(60_000, "book").split()
    spans = [
        (0, 90),
        (130, 190),
        (300, 340),
        (31_000, 36_000),
        (59_950, 60_000),
        (500, 530),
    ]
    passages = [" ".join(item[start:end]) for start, end in spans]
    passages += [
        apply_random_edits(" ".join(item[20_100:20_200]), 15, 0),
        " ".join(item[500:512]),
    ]
    docs = [(n, "zulu " * 20 + text + " zulu" * 20) for n, text in enumerate(passages)]

    *verbatim, edited, too_short = leaks_in(spark, docs, [(7, " ".join(item))])
    sizes = [end - start for start, end in spans]
    assert verbatim == [[(min(size / 80, 1.0), 7, 20, 20 + size)] for size in sizes]
    assert [leak.item_id for leak in edited] == [7]
    assert too_short == []


def test_detects_passage_shared_by_many_items(spark):
    passage = random_text(100, "passage")
    items = [f"{passage} {random_text(60, item_id)}" for item_id in range(21)]
    assert find_passage_leaks(spark, [passage], items) == [
        [(1.0, item_id, 20, 120) for item_id in range(21)]
    ]


def test_long_quote_is_a_leak_unless_boilerplate(spark):
    short, long, shared = (random_text(size, size).split() for size in (59, 120, 100))
    boilerplate = random_text(20, "instructions")
    items = [" ".join(short), " ".join(long)]
    items += [
        f"{boilerplate} {random_text(60, f'question {n}')} {' '.join(shared)}"
        for n in range(21)
    ]
    quotes = (
        short[5:34],
        long[40:79],
        long[-13:],
        long[-12:],
        items[2].split()[:25],
        shared[9:29],
    )
    assert find_passage_leaks(spark, map(" ".join, quotes), items) == [
        [(29 / 59, 0, 20, 49)],
        [(39 / 80, 1, 20, 59)],
        [(13 / 80, 1, 20, 33)],
        [],
        [],
        [(20 / 80, item_id, 20, 40) for item_id in range(2, 23)],
    ]
    (unfiltered_leaks,) = find_passage_leaks(
        spark, [boilerplate], items, max_items=None
    )
    assert unfiltered_leaks == [(20 / 80, item_id, 20, 40) for item_id in range(2, 23)]


def test_detects_copies_with_no_shared_trigram(spark):
    def apply_periodic_edits(item, period, phase, pattern):
        words = enumerate(item.split())
        return " ".join(
            pattern.format(w) if i % period == phase else w for i, w in words
        )

    # The second item's words are so frequent in this corpus that none of its n-grams is rare.
    items = [random_text(60, "rare"), random_text(30, "common")]
    filler = " ".join(f"{word} zulu zulu zulu " * 300 for word in items[1].split())
    patterns = (3, "other"), (3, ""), (2, "{} other"), (1, "{} other")
    edits = [
        (period, phase, pattern)
        for period, pattern in patterns
        for phase in range(period)
    ]
    copies = [apply_periodic_edits(item, *edit) for item in items for edit in edits]
    actual = find_passage_leaks(spark, [*copies, filler], items)
    expected = [[0]] * len(edits) + [[1]] * len(edits) + [[]]
    assert [[leak.item_id for leak in leaks] for leaks in actual] == expected


def test_each_seed_maps_to_bounded_excerpt_with_surrounding_context(spark):
    n_words, size = 95, 10
    items = spark.createDataFrame(
        [(1, 1, list(range(n_words)))], ["item", "item_id", "words"]
    )
    seed_rows = [(pos, 1, pos, n_words) for pos in range(n_words)]
    seeds = spark.createDataFrame(seed_rows, ["gram", "item", "item_at", "n_words"])
    excerpts, seeds = decontamination._split_into_excerpts(items, seeds, size)
    rows = seeds.join(excerpts, ["item", "part"]).collect()
    assert sorted(row.gram for row in rows) == list(range(n_words))
    for row in rows:
        assert row.words[row.item_at] == row.gram
        assert len(row.words) == row.n_words <= 3 * size
        assert {max(row.gram - size, 0), min(row.gram + size, n_words - 1)} <= set(
            row.words
        )


def test_detects_items_in_unspaced_scripts_and_very_short_items(spark):
    items = [
        "下列哪一项最能说明植物在夜间也会进行呼吸作用，并释放出二氧化碳？",
        "次の文章を読んで、筆者が最も伝えたいことを一つ選びなさい。",
        "ข้อใดต่อไปนี้อธิบายการสังเคราะห์ด้วยแสงได้ถูกต้องที่สุด",
        "Quixotic zephyrs?",
        "Floccinaucinihilipilification",
    ]
    texts = [f"今天天气很好{item}我们去公园" for item in items]
    texts += [texts[0].replace("说明", "表示"), "今天植物在公园里 quixotic and zephyrs"]
    benchmark = make_df(spark, enumerate(items), "benchmark")
    flagged_df = flag_contaminated(make_df(spark, enumerate(texts)), benchmark)
    actual = [
        row.worst and row.worst.item_id
        for row in flagged_df.orderBy("doc_id").collect()
    ]
    assert actual == [0, 1, 2, 3, 4, 0, None]


def test_boilerplate_is_not_aligned_with_every_matching_item(spark, passages):
    boilerplate = random_text(20, "instructions")
    items = [f"{boilerplate} {random_text(50, item_id)}" for item_id in range(200)]
    actual = find_passage_leaks(spark, [*[boilerplate] * 100, items[7]], items)
    assert actual == [[]] * 100 + [[(1.0, 7, 20, 90)]]
    assert len(passages) < 10


def test_passage_count_and_size_are_bounded_for_large_inputs(
    spark, sample_dir, passages
):
    words = " ".join(
        text for (text,) in read_rows(sample_dir, "documents", "text")
    ).split()
    rng = random.Random(0)
    items = [" ".join(rng.choices(words, k=40)) for _ in range(3000)]
    halves = (" ".join(rng.choices(words, k=80_000)) for _ in range(2))
    (leaks,) = leaks_in(spark, [(1, f" {items[5]} ".join(halves))], enumerate(items))
    assert [leak.item_id for leak in leaks] == [5]
    assert len(passages) < 200
    assert max(passages) < 300


@given(
    st.lists(
        st.lists(st.integers(0, 3), min_size=5, max_size=5), min_size=2, max_size=2
    )
)
@settings(deadline=None, database=None)
def test_lcs_lengths_match_brute_force(pair):
    def get_subsequences(sequence):
        return {
            subseq
            for size in range(6)
            for subseq in combinations(filter(None, sequence), size)
        }

    lcs_length = max(map(len, get_subsequences(pair[0]) & get_subsequences(pair[1])))
    assert compute_lcs_lengths(*np.array(pair, np.uint8)[:, None]).tolist() == [
        lcs_length
    ]


def test_recall_against_all_pairs_alignment(spark, sample_dir, record_property):
    def read_word_lists(table):
        return [
            plain.letters_of(text).split()
            for (text,) in read_rows(sample_dir, table, "text")
        ]

    rng = random.Random(2)
    items = read_word_lists("benchmark")
    base_docs = read_word_lists("documents")
    texts = []
    for doc_id, base_doc in enumerate(base_docs[:600]):
        item = items[doc_id % len(items)]
        edited_item = apply_random_edits(
            " ".join(item), rng.randrange(len(item) * 3 // 4), doc_id
        )
        texts.append([*base_doc[:30], *edited_item.split(), *base_doc[30:60]])

    def compute_score(item, text):
        raw_score = align(
            *(np.array([hash(word) for word in words]) for words in (item, text))
        )[0]
        return min(raw_score / (2 * min(len(item), 80)), 1.0)

    scores = {
        (n, m): compute_score(b, a)
        for n, a in enumerate(texts)
        for m, b in enumerate(items)
    }
    expected = {pair for pair, score in scores.items() if score >= 0.5}
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    leaks = enumerate(leaks_in(spark, docs, benchmark))
    actual = {
        (n, leak.item_id): leak.score
        for n, doc_leaks in leaks
        for leak in doc_leaks
        if leak.score >= 0.5
    }
    record_property("recall", f"{len(actual)} of {len(expected)}")
    assert actual == {pair: scores[pair] for pair in actual}
    assert 300 < 0.99 * len(expected) <= len(actual)
