"""Exact Jaccard similarity join on word shingles, with multiple prefix filters (Rong et al., 2013).

If two sets meet the similarity threshold, their prefixes (first few shingles) overlap under *any*
global ordering of the shingles. Candidate pairs are generated from the rarest-first prefixes, and
must also pass the prefix filter under every other ordering before they are verified.

When only connected components are needed, sets already known to be connected are never compared.
Clusters of near-duplicates are first connected through a few pivots, at linear cost. The remaining
cross-group pairs are then searched exhaustively, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.llm.frames import document_key, wrap_rows_with_key, text_or_empty
from sheafline.llm.repeats import Fingerprints, Repeats, find_repeats
from sheafline.llm.words import (
    HASH_BASES,
    NON_WHITESPACE,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    find_run_starts,
    split_words,
)
from sheafline.operators.graphs import connected_components
from sheafline.operators.once import with_column_once
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import ScratchTables, materialize

# Number of 64-bit words in each set's bitmap.
_BITMAP_WORDS = 8

# Approximate number of sets on each side of a tile in the exhaustive search.
_TILE = 1024

# Keep trying pivots while the exhaustive search would exceed this many comparisons per entry.
_DENSE = 1024


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose ``shingle_words``-word shingles have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    forms a single shingle. ``n_orders`` affects how many pairs are verified, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.n_orders < 1:
            raise ValueError(f"{self} is out of range.")

    def is_reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether two sets with the given overlap and sizes meet the threshold."""
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * (
            size_a + size_b
        )

    def shingles(self, texts: pa.Array) -> Fingerprints:
        """Return fingerprints of the distinct shingles in each text."""
        words = split_words(texts, NON_WHITESPACE, lower_ascii=True)
        widths = np.minimum(words.counts, self.shingle_words)
        word_hashes = words.hashes()
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        text_ids = offsets_to_segment_ids(sizes_to_offsets(n_windows))
        hashes, routing_hashes = (
            rolling_hashes(word_hashes, starts, widths[text_ids], base)
            for base in HASH_BASES
        )
        order = np.argsort(hashes + text_ids.astype(np.uint64))
        distinct_idx = np.sort(
            np.minimum.reduceat(order, find_run_starts(hashes[order], text_ids[order]))
        )
        sizes = np.bincount(text_ids[distinct_idx], minlength=len(texts))
        return Fingerprints(sizes, hashes[distinct_idx], routing_hashes[distinct_idx])

    def describe(self, repeats: Repeats) -> dict[str, pa.Array | np.ndarray]:
        """Compute each set's size, plus its join columns if it shares enough shingles to match.

        Shingles unique to one text sort first in every ordering and can never match, so only the
        ``shared`` shingles are stored, and each prefix contains only those.
        """
        min_overlap = -(-self.percent * repeats.n_items // 100)
        n_shared = np.diff(repeats.offsets)
        n_shared[n_shared < min_overlap] = 0
        shared_idx = concat_ranges(repeats.offsets[:-1], n_shared)
        offsets = sizes_to_offsets(n_shared)
        tokens = repeats.numbers[shared_idx]
        counts = repeats.counts[shared_idx]
        text_ids = offsets_to_segment_ids(offsets)

        prefix_lengths = np.where(n_shared > 0, n_shared - min_overlap + 1, 0)
        prefix_idx = concat_ranges(offsets[:-1], prefix_lengths)
        prefixes = {}
        for order in range(self.n_orders):
            # Later orderings use coarser frequency buckets, and each has its own tie-breaker.
            frequency = (
                np.log2(counts).astype(np.int64) // (2 * order) if order else counts
            )
            tiebreaker = mix64(
                tokens.view(np.uint64) * np.uint64(self.n_orders) + np.uint64(order)
            )
            sorted_tokens = tokens[np.lexsort((tiebreaker, frequency, text_ids))]
            prefixes[f"prefix_{order}"] = to_list_array(
                sizes_to_offsets(prefix_lengths), sorted_tokens[prefix_idx]
            )

        word_idx, bit_idx = np.divmod(
            mix64(tokens.view(np.uint64)) % np.uint64(64 * _BITMAP_WORDS), 64
        )
        bitmaps = np.zeros((len(n_shared), _BITMAP_WORDS), np.uint64)
        np.bitwise_xor.at(bitmaps, (text_ids, word_idx), np.uint64(1) << bit_idx)
        rarity = (
            np.bincount(text_ids, 1 / counts, len(n_shared))
            + repeats.n_items
            - n_shared
        )
        return {
            "n_shingles": repeats.n_items,
            "n_shared": n_shared,
            "rarity": rarity / np.maximum(repeats.n_items, 1),
            "bitmap": to_list_array(
                np.arange(len(bitmaps) + 1) * _BITMAP_WORDS, bitmaps.ravel()
            ),
            "shared": to_list_array(offsets, tokens),
            **prefixes,
        }

    @property
    def prefixes(self) -> list[str]:
        """The prefix column names, one per ordering."""
        return [f"prefix_{order}" for order in range(self.n_orders)]


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty()))


def _build_shingle_sets(
    docs: DataFrame, text_stats: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Apply :meth:`JaccardSimilarity.describe` to each distinct text, keyed by digest as ``node``."""
    texts = docs.select(_text_digest().alias("key"), text_or_empty().alias("text"))
    duplicate_filter = BloomFilter(
        text_stats.where(F.col("n_copies") > 1).select("node")
    )
    deduplicated = duplicate_filter.suspects(texts, F.col("key")).distinct()
    distinct_texts = deduplicated.union(duplicate_filter.others(texts, F.col("key")))
    n_bytes = text_stats.agg(F.sum("n_bytes")).first()[0] or 0
    array_fields = (
        f"{name} array<bigint>" for name in ("bitmap", "shared", *similarity.prefixes)
    )
    schema = ", ".join(
        ["n_shingles bigint", "n_shared bigint", "rarity double", *array_fields]
    )
    sets = find_repeats(
        distinct_texts, n_bytes, similarity.shingles, similarity.describe, schema
    )
    return sets.withColumnRenamed("key", "node")


def _build_prefix_index(sets: DataFrame, group: Column) -> DataFrame:
    """Build an inverted index with one ``entry`` per ``token`` in each set's first prefix.

    ``rest`` is the number of shared shingles from that token onward.
    """
    n_remaining = (F.col("n_shared") - F.col("at")).alias("rest")
    entry = F.struct(
        "node", "n_shingles", "n_shared", "bitmap", group.alias("group"), n_remaining
    )
    exploded = sets.select("*", F.posexplode("prefix_0").alias("at", "token"))
    return exploded.select("token", "rarity", entry.alias("entry"))


def _may_link(similarity: JaccardSimilarity) -> Column:
    """Return whether entries ``a`` and ``b`` of a token are in different groups and could match.

    Positional filter: if this is their first common shingle, the overlap cannot exceed the number
    of shingles remaining in either set. Bitmap filter: each differing bit implies a shingle that
    is in only one of the sets.
    """
    a, b = F.col("a"), F.col("b")
    xor_words = (
        a["bitmap"][i].bitwiseXOR(b["bitmap"][i]) for i in range(_BITMAP_WORDS)
    )
    hamming_distance = sum(map(F.bit_count, xor_words))
    max_overlap = F.least(
        a["rest"],
        b["rest"],
        F.shiftright(a["n_shared"] + b["n_shared"] - hamming_distance, 1),
    )
    can_match = similarity.is_reached(max_overlap, a["n_shingles"], b["n_shingles"])
    return (a["group"] != b["group"]) & can_match


def _generate_pivot_pairs(
    entries: DataFrame, rank: Column, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each set with up to two candidate pivots, from its most and least frequent tokens.

    A token's pivot is the set with the lowest ``rank`` among those whose prefix contains it.
    """
    pivot = F.min_by("entry", F.struct(rank, "entry.node")).alias("b")
    pivots = entries.groupBy("token").agg(pivot, F.count("*").alias("n"))
    candidates = skew_join(
        entries.withColumnRenamed("entry", "a"), pivots.where(F.col("n") > 1), ["token"]
    )
    selected_pivots = F.array(
        *(agg_func("b.node", "n") for agg_func in (F.max_by, F.min_by))
    )
    return (
        candidates.where(_may_link(similarity))
        .groupBy(F.col("a.node").alias("a"))
        .agg(F.array_distinct(selected_pivots).alias("pivots"))
        .select("a", F.explode("pivots").alias("b"))
    )


def _find_cross_group_tokens(entries: DataFrame) -> DataFrame:
    """Return prefix tokens that occur in multiple groups, each with its ``largest`` group."""
    group_counts = entries.groupBy("token", "entry.group").count()
    return (
        group_counts.groupBy("token")
        .agg(
            F.sum("count").alias("n_entries"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
            F.max_by("group", "count").alias("largest"),
        )
        .where(F.col("n_outside") > 0)
    )


def _generate_cross_group_pairs(
    entries: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Generate all cross-group candidate pairs without self-joining a token's largest group."""

    def tile_keys(side: str, other_side: str) -> list[Column]:
        other_tiles = F.sequence(F.lit(0), F.ceil(F.col(f"n_{other_side}") / _TILE) - 1)
        tile_id = F.pmod(F.xxhash64("entry.node"), F.ceil(F.col(f"n_{side}") / _TILE))
        return [tile_id.alias(side), F.explode(other_tiles).alias(other_side)]

    entry = F.col("entry")
    outside_largest = entries.where(entry["group"] != F.col("largest"))
    left = outside_largest.select(
        "token", entry.alias("a"), "largest", *tile_keys("outside", "entries")
    )
    right = entries.select("token", entry.alias("b"), *tile_keys("entries", "outside"))
    is_canonical = (F.col("b.group") == F.col("largest")) | (
        F.col("a.node") < F.col("b.node")
    )
    pairs = left.join(right, ["token", "outside", "entries"]).where(
        is_canonical & _may_link(similarity)
    )
    nodes = F.col("a.node"), F.col("b.node")
    return pairs.select(
        F.least(*nodes).alias("a"), F.greatest(*nodes).alias("b")
    ).distinct()


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the pairs that pass every prefix filter and then the exact Jaccard threshold."""

    def join_set_columns(df: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            side_df = sets.select(
                F.col("node").alias(side), F.struct(*columns).alias(f"of_{side}")
            )
            df = skew_join(df, side_df, [side])
        return df

    a, b = F.col("of_a"), F.col("of_b")
    candidates = join_set_columns(pairs, *similarity.prefixes)
    for prefix in similarity.prefixes:
        candidates = candidates.where(F.arrays_overlap(a[prefix], b[prefix]))
    with_shingles = join_set_columns(
        candidates.select("a", "b"), "n_shingles", "shared"
    )
    overlap = F.col("overlap")
    sizes = (a["n_shingles"], b["n_shingles"])
    return (
        with_column_once(
            with_shingles,
            "overlap",
            F.size(F.array_intersect(a["shared"], b["shared"])),
        )
        .where(similarity.is_reached(overlap, *sizes))
        .select("a", "b", (overlap / (sum(sizes) - overlap)).alias("jaccard"))
    )


def _find_linked_components(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one match."""
    scratch, edges = (
        ScratchTables(sets.sparkSession, label)
        for label in ("jaccard", "jaccard-links")
    )
    sets = sets.where(F.col("n_shared") > 0)

    def update_components(pairs: DataFrame) -> DataFrame:
        edges.save(_verified(pairs, sets, similarity))
        return scratch.save(connected_components(edges.read_all()))

    # Start with the pivots that have the fewest rare shingles, as a cluster's original text does.
    entries = _build_prefix_index(sets, F.col("node"))
    rank = F.col("rarity")
    prev_cost = float("inf")
    while True:
        components = update_components(_generate_pivot_pairs(entries, rank, similarity))
        with_components = sets.join(components, "node", "left")
        entries = _build_prefix_index(with_components, F.coalesce("component", "node"))
        tokens = scratch.save(_find_cross_group_tokens(entries))
        entries = BloomFilter(tokens.select("token")).suspects(entries, F.col("token"))
        entries = skew_join(entries, tokens, ["token"])
        comparisons = F.col("n_entries").cast("double") * F.col("n_outside")
        n_entries, cost = tokens.agg(F.sum("n_entries"), F.sum(comparisons)).first()
        if not cost:
            return components
        if cost <= _DENSE * n_entries or cost > prev_cost / 2:
            return update_components(_generate_cross_group_pairs(entries, similarity))
        prev_cost = cost
        rank = F.xxhash64("entry.node", "token", F.lit(cost))


def _deduplicate_and_shingle(
    docs: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, ...]:
    """Return each row's ``key`` and ``node``, each node's count and ``first`` key, and its set."""
    n_bytes = F.octet_length(text_or_empty()).alias("n_bytes")
    doc_nodes = docs.select(
        document_key().alias("key"), _text_digest().alias("node"), n_bytes
    )
    doc_nodes = materialize(doc_nodes, "text-digests")
    nulls_last = F.struct(F.col("key.doc_id").isNull(), "key")
    text_stats = doc_nodes.groupBy("node", "n_bytes").agg(
        F.count("*").alias("n_copies"), F.min(nulls_last).alias("first")
    )
    text_stats = materialize(text_stats, "distinct-texts")
    return (
        doc_nodes,
        text_stats,
        materialize(_build_shingle_sets(docs, text_stats, similarity), "shingle-sets"),
    )


def _assign_groups(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles`` with its group's ``first`` key and ``size``."""
    doc_nodes, text_stats, sets = _deduplicate_and_shingle(docs, similarity)
    nodes = (
        text_stats.join(sets.select("node", "n_shingles"), "node")
        .join(_find_linked_components(sets, similarity), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    groups = nodes.groupBy("component").agg(
        F.min("first")["key"].alias("first"), F.sum("n_copies").alias("size")
    )
    node_groups = skew_join(
        nodes.select("node", "n_shingles", "component"), groups, ["component"]
    )
    has_words = F.col("n_shingles") > 0
    return skew_join(doc_nodes, node_groups, ["node"]).select(
        "key",
        "n_shingles",
        F.when(has_words, F.col("first")).otherwise(F.col("key")).alias("first"),
        F.when(has_words, F.col("size")).otherwise(1).alias("size"),
    )


def find_similar_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Group documents into connected components of similar texts, with no false negatives.

    The result has one row per input row: ``doc_id``, ``n_shingles``, the group's smallest id as
    ``component_id``, and its row count as ``component_size``. The threshold is inclusive. A text
    that is null or has no words never matches, even against an identical text. Repeated rows count
    as exact duplicates, ``component_id`` is null only if every id in the group is null, and other
    columns are ignored.
    """
    return _assign_groups(docs, similarity).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and ``jaccard``.

    Exact duplicates are represented by their smallest id. Edge cases are handled as in
    :func:`find_similar_groups`. Prefer that function when there are many near-duplicates, since
    this one emits a row for every matching pair.
    """
    _, text_stats, sets = _deduplicate_and_shingle(docs, similarity)
    entries = _build_prefix_index(sets, F.col("node"))
    entries = skew_join(
        entries,
        materialize(_find_cross_group_tokens(entries), "shared-tokens"),
        ["token"],
    )
    edges = _verified(
        _generate_cross_group_pairs(entries, similarity), sets, similarity
    )
    for side in "ab":
        ids = text_stats.select(
            F.col("node").alias(side), F.col("first.key.doc_id").alias(f"id_{side}")
        )
        edges = skew_join(edges, ids, [side])
    ids = F.sort_array(F.array("id_a", "id_b"))
    return edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "jaccard")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_similar_groups` group, with all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    is_representative = (F.col("key") == F.col("first")).alias("stays")
    duplicates = (
        _assign_groups(docs, similarity).groupBy("key", is_representative).count()
    )
    duplicates = materialize(
        duplicates.where("NOT stays OR count > 1"), "near-duplicates"
    )
    rows = wrap_rows_with_key(docs, document_key())
    bloom_filter = BloomFilter(duplicates.select("key"))
    keys_to_drop = duplicates.where(~F.col("stays"))
    retained = skew_join(
        bloom_filter.suspects(rows, F.col("key")), keys_to_drop, ["key"], "left_anti"
    )
    return (
        retained.dropDuplicates(["key"])
        .union(bloom_filter.others(rows, F.col("key")))
        .select("row.*")
    )
