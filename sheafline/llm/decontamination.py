"""Benchmark contamination detection using rare n-gram seeds and Smith-Waterman alignment.

Document n-grams are joined to the seeds of the benchmark items. Each carries a few bytes describing
its neighbouring words, which filters out most chance matches before any text is shuffled. This leaves
one row per document, item and passage, holding only that passage's words. Row size is independent of
the benchmark size, and the passages of a long document can be aligned in parallel.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sheafline.llm import seeds as seeding
from sheafline.llm.alignment import (
    MATCH,
    align,
    find_longest_exact_match,
    may_contain_exact_match,
    score_upper_bound,
)
from sheafline.llm.frames import (
    join_sparse,
    document_key,
    wrap_rows_with_key,
    make_text_udf,
    valid_utf8_text,
)
from sheafline.llm.seeds import NGRAMS_SCHEMA, extract_ngrams, tokenize_for_matching
from sheafline.llm.words import to_list_array, hash_ngrams, find_run_starts
from sheafline.operators.once import with_column_once
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import skew_join, top_row_per_key
from sheafline.sources.scratch import materialize

# A seed hit becomes a candidate if at least this many of the 16 surrounding words also match.
_MIN_NEIGHBOURS = 4

_LEAK_COLUMNS = ("score", "item_id", "first_word", "end_word")
_ALIGNMENT_TYPE = pa.struct(
    {"score": pa.float64(), "start": pa.int64(), "end": pa.int64()}
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds that define when a benchmark item counts as leaked.

    Words are compared in lower case and without punctuation. In scripts without spaces, such as
    Chinese, Japanese or Thai, each character is a word. A leak's score is its alignment score
    relative to an exact copy's, so ``min_score`` 0.5 matches half an item verbatim, or the whole
    item with every third word changed. Longer items reach the maximum score at ``full_words`` words.
    An alignment must score at least as much as ``min_words`` matching words, or as the whole item
    if that is shorter, even a single word.

    An exact match of ``quote_words`` consecutive words is also a leak, regardless of score.
    Boilerplate does not count towards that length. It is any span of at least ``min_words`` words
    that is shared by more than ``max_items`` items and is shorter than ``min_score`` times
    ``full_words``. With ``max_items=None`` nothing is boilerplate, and every such match is a leak.

    Only passages around a seed, a rare n-gram of ``seed_words`` words, are aligned. A seed may skip
    one word between adjacent words, in the document, the item or both. Any ``min_words`` unchanged
    words that are not boilerplate contain a seed, as does a full copy with every third word
    substituted, inserted or deleted. A copy that contains no seed is not detected.
    """

    min_score: float = 0.5
    seed_words: int = 3
    min_words: int = 8
    full_words: int = 80
    quote_words: int = 13
    max_items: int | None = 20

    def compare(
        self, item: np.ndarray, shared_at: np.ndarray, passage: np.ndarray
    ) -> tuple[float, int, int] | None:
        """Return the score, start and end of the leak in a passage, or None if there is none."""
        full_score, score_floor = (
            MATCH * min(len(item), n) for n in (self.full_words, self.min_words)
        )
        threshold = max(self.min_score * full_score, score_floor)
        if score_upper_bound(item, passage) >= threshold:
            raw_score, start, end = align(item, passage)
            if raw_score >= threshold:
                return min(raw_score / full_score, 1.0), start, end
        if may_contain_exact_match(item, passage, self.quote_words):
            n_distinctive, start, end = find_longest_exact_match(
                item, self._own_words(len(item), shared_at), passage
            )
            if n_distinctive >= self.quote_words:
                return min(MATCH * (end - start) / full_score, 1.0), start, end
        return None

    def _own_words(self, n_words: int, shared_at: np.ndarray) -> np.ndarray:
        """Return a mask of non-boilerplate words, given the start offsets of widely shared phrases."""
        is_distinctive = np.ones(n_words, bool)
        is_distinctive[
            np.minimum(shared_at[:, None] + np.arange(self.min_words), n_words - 1)
        ] = False
        run_lengths = np.diff(find_run_starts(is_distinctive), append=n_words)
        return is_distinctive | np.repeat(
            run_lengths >= self.min_score * self.full_words, run_lengths
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and benchmark item leaked into it.

    The columns are ``key`` (the :func:`document_key`), ``score``, ``item_id`` and the document's
    word range [``first_word``, ``end_word``). Overlapping alignments of the same item are merged
    into one leak with their highest score. If several leaks remain, the highest-scoring is returned,
    with ties going to the longest and then the earliest.

    ``benchmark`` has ``item_id`` and ``text`` and may be of any size. Items with identical words are
    deduplicated to the smallest id, and items without words never match. For a long item, only the
    excerpt around the seed is aligned, with at least twice ``full_words`` of context on each side.
    """
    texts = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))
    shapes = seeding.build_seed_shapes(rules.seed_words)
    max_items = math.inf if rules.max_items is None else rules.max_items
    items = materialize(
        _prepare_distinct_items(benchmark, shapes, rules), "benchmark-items"
    )
    items = materialize(
        _mark_shared_phrases(items, rules, max_items), "benchmark-phrases"
    )

    part_words = 2 * max(rules.full_words, rules.min_words)
    seeds = seeding.select_rare_seeds(items, texts, shapes, rules.min_words, max_items)
    excerpts, seeds = _split_into_excerpts(items, seeds, part_words)
    candidates = _find_candidate_passages(
        texts, materialize(seeds, "benchmark-seeds"), shapes, rules
    )
    # A passage spans at most four excerpts, and an excerpt at most three parts.
    passages = _with_passages(candidates, texts, 12 * part_words)

    relative_offsets = F.transform("shared_at", lambda pos: pos - F.col("start"))
    excerpt_offsets = F.filter(
        relative_offsets, lambda pos: (pos >= 0) & (pos < F.size("words"))
    ).alias("shared_at")
    excerpts = excerpts.select("item", "part", "item_id", "words", excerpt_offsets)

    @F.arrow_udf(from_arrow_type(_ALIGNMENT_TYPE))
    def align_batch(
        words: pa.Array, shared_at: pa.Array, passage: pa.Array
    ) -> pa.Array:
        rows = zip(words, shared_at, passage, strict=True)
        alignments = [
            rules.compare(*(cell.values.to_numpy() for cell in row)) for row in rows
        ]
        return pa.array(alignments, _ALIGNMENT_TYPE)

    pairs = skew_join(passages, excerpts, ["item", "part"])
    aligned = with_column_once(
        pairs, "found", align_batch("words", "shared_at", "passage")
    )
    return _select_best_leaks(
        aligned.where(F.col("found").isNotNull()).select(
            "key",
            "item",
            "item_id",
            "found.score",
            (F.col("first") + F.col("found.start")).alias("first_word"),
            (F.col("first") + F.col("found.end")).alias("end_word"),
        )
    )


def _prepare_distinct_items(
    benchmark: DataFrame, shapes: list[tuple], rules: LeakRules
) -> DataFrame:
    """Return each distinct ``item`` with hashed ``words``, ``grams`` and ``min_words``-word ``phrases``.

    An item shorter than a seed has a single n-gram covering all of its words.
    """
    short_shapes = [tuple(range(size)) for size in range(1, rules.seed_words)]

    def extract_features(texts: pa.Array) -> pa.Array:
        words = tokenize_for_matching(texts)
        hashes = words.hashes()
        fields = {
            "words": to_list_array(words.offsets, hashes),
            "grams": extract_ngrams(words, shapes + short_shapes),
            "phrases": hash_ngrams(words, hashes, rules.min_words),
        }
        return pa.record_batch(fields).to_struct_array()

    def is_seed_candidate(gram: Column) -> Column:
        covers_whole_item = gram["shape"] == len(shapes) + F.size("words") - 1
        return (gram["shape"] < len(shapes)) | covers_whole_item

    features_udf = make_text_udf(
        extract_features,
        f"words array<bigint>, grams {NGRAMS_SCHEMA}, phrases array<bigint>",
    )
    fields = F.inline(F.array(features_udf(valid_utf8_text())))
    items = benchmark.select(F.col("item_id").cast("bigint"), fields).withColumns(
        {"item": F.xxhash64("words"), "grams": F.filter("grams", is_seed_candidate)}
    )
    return top_row_per_key(items, ["item"], F.bitwise_not("item_id"))


def _mark_shared_phrases(
    items: DataFrame, rules: LeakRules, max_items: float
) -> DataFrame:
    """Replace ``phrases`` with ``shared_at``, the offsets of phrases in more than ``max_items`` items.

    ``idle_at`` holds the same offsets if those phrases alone cover too few words to count as a leak.
    """
    occurrences = items.select("item", F.posexplode("phrases").alias("at", "phrase"))
    phrase_counts = occurrences.groupBy("phrase").agg(
        F.count_distinct("item").alias("n_items")
    )
    shared = skew_join(
        occurrences, phrase_counts.where(F.col("n_items") > max_items), ["phrase"]
    )
    covered = F.flatten(
        F.collect_list(F.sequence("at", F.col("at") + rules.min_words - 1))
    )
    by_item = shared.groupBy("item").agg(
        F.collect_list("at").alias("shared_at"),
        F.size(F.array_distinct(covered)).alias("n_shared"),
    )
    n_required = rules.min_score * F.least(F.size("words"), F.lit(rules.full_words))
    idle_at = F.when(F.col("n_shared") < n_required, F.col("shared_at"))
    offset_columns = {"shared_at": F.col("shared_at"), "idle_at": idle_at}
    return (
        items.drop("phrases")
        .join(by_item, "item", "left")
        .withColumns(
            {
                name: F.coalesce(value, F.array())
                for name, value in offset_columns.items()
            }
        )
    )


def _split_into_excerpts(
    items: DataFrame, seeds: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split items into parts of ``size`` words. An excerpt is a ``part`` plus its adjacent parts.

    Returns the excerpts with their ``words``, and the seeds with their offset within the excerpt
    and the excerpt's length.
    """

    def get_excerpt_bounds(n_words: Column) -> tuple[Column, Column]:
        start = F.greatest((F.col("part") - 1) * size, F.lit(0))
        return start, F.least((F.col("part") + 2) * size, n_words) - start

    def get_part_index(offset: Column) -> Column:
        return F.floor(offset / size).cast("int")

    part_index = F.explode(F.sequence(F.lit(0), get_part_index(F.size("words")))).alias(
        "part"
    )
    parts = items.select("*", part_index)
    start, length = get_excerpt_bounds(F.size("words"))
    excerpts = parts.withColumns(
        {"words": F.slice("words", start + 1, length), "start": start}
    )

    seeds = seeds.withColumn("part", get_part_index(F.col("item_at")))
    start, length = get_excerpt_bounds(F.col("n_words"))
    return excerpts, seeds.withColumns(
        {"item_at": F.col("item_at") - start, "n_words": length}
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, shapes: list[tuple], rules: LeakRules
) -> DataFrame:
    """Find the passages, as word ranges [``first``, ``end``), to align with each item ``part``.

    Each text is divided into buckets of the excerpt's length. The passage surrounds the bucket in
    which the excerpt would start, as estimated from the seed's offset.
    """
    short_item_lengths = (
        seeds.where(F.col("n_words") < rules.seed_words).select("n_words").distinct()
    )
    shapes = shapes + [tuple(range(size)) for (size,) in short_item_lengths.collect()]
    seed_bitmap = texts.sparkSession.sparkContext.broadcast(
        seeding.build_seed_bitmap(seeds)
    )

    def extract_candidate_ngrams(batch: pa.Array) -> pa.Array:
        return extract_ngrams(tokenize_for_matching(batch), shapes, seed_bitmap.value)

    ngrams = texts.select(
        "key",
        F.inline_outer(make_text_udf(extract_candidate_ngrams, NGRAMS_SCHEMA)("text")),
    )
    hits = skew_join(
        BloomFilter(seeds.select("gram")).suspects(ngrams, F.col("gram")),
        seeds,
        ["gram"],
    )
    n_common = seeding.count_common_neighbours(
        F.struct("before", "after"), F.col("in_item")
    )
    n_required = min(_MIN_NEIGHBOURS + rules.seed_words, rules.min_words)
    excerpt_length = F.col("n_words")
    bucket = F.floor((F.col("at") - F.col("item_at")) / excerpt_length)
    passages = hits.where(
        n_common + rules.seed_words >= F.least(excerpt_length, F.lit(n_required))
    ).select(
        "key",
        "item",
        "part",
        F.greatest((bucket - 1) * excerpt_length, F.lit(0)).alias("first"),
        ((bucket + 3) * excerpt_length).alias("end"),
    )
    try:
        return materialize(passages.distinct(), "leak-candidates")
    finally:
        seed_bitmap.unpersist()


def _with_passages(candidates: DataFrame, texts: DataFrame, stride: int) -> DataFrame:
    """Add the hashed words of each ``passage``, which has at most ``stride`` words.

    Candidate texts are split into chunks of ``2 * stride`` words with 50% overlap.
    """

    def hash_words(batch: pa.Array) -> pa.Array:
        words = tokenize_for_matching(batch)
        return to_list_array(words.offsets, words.hashes())

    candidate_texts = BloomFilter(candidates.select("key")).suspects(
        texts, F.col("key")
    )
    hashed = with_column_once(
        candidate_texts, "words", make_text_udf(hash_words, "array<bigint>")("text")
    )
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.size("words"), F.lit(stride))
    ).alias("start")
    chunks = (
        hashed.select("key", "words", chunk_starts)
        .select(
            "key",
            "start",
            F.slice("words", F.col("start") + 1, 2 * stride).alias("section"),
        )
        .dropDuplicates(["key", "start"])
    )
    first = F.col("first").cast("int")
    end = F.col("end").cast("int")
    with_chunk_start = candidates.withColumn("start", first - first % stride)
    passage = F.slice("section", first % stride + 1, end - first).alias("passage")
    joined = skew_join(with_chunk_start, chunks, ["key", "start"])
    return joined.select("key", "item", "part", "first", passage)


def _select_best_leaks(alignments: DataFrame) -> DataFrame:
    """Merge overlapping alignments per text and item; keep the best by score, length, then position."""
    window = Window.partitionBy("key", "item").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        alignments.withColumn("opens", F.col("first_word") >= prev_max_end)
        .withColumn("leak", F.count_if("opens").over(window))
        .groupBy("key", "item", "item_id", "leak")
        .agg(
            F.max("score").alias("score"),
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
        )
    )
    n_words = F.col("end_word") - F.col("first_word")
    return top_row_per_key(
        merged, ["key", "item"], "score", n_words, -F.col("leak")
    ).select("key", *_LEAK_COLUMNS)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the ``worst`` leak for each input row.

    Ties between leaks go to the smallest item id; use :func:`find_leaks` to get all of them. Null
    and empty texts are never flagged, and an empty benchmark flags nothing. Long texts are searched
    in full. Duplicate rows get the same result, ids may be null, and other columns are ignored.
    """
    worst = F.min_by(
        F.struct(*_LEAK_COLUMNS), F.struct(-F.col("score"), *_LEAK_COLUMNS[1:])
    ).alias("worst")
    leaks_by_doc = (
        find_leaks(docs, benchmark, rules)
        .groupBy("key")
        .agg(F.count("*").alias("n"), worst)
    )
    return skew_join(
        docs.select(document_key().alias("key")), leaks_by_doc, ["key"], "left"
    ).select(
        "key.doc_id",
        F.col("worst").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "worst",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    contaminated_keys = materialize(
        find_leaks(docs, benchmark, rules).select("key").distinct(), "leaks"
    )
    return join_sparse(
        wrap_rows_with_key(docs, document_key()), contaminated_keys, "left_anti"
    ).select("row.*")
