"""Select seeds (rare n-grams of benchmark items) and locate their occurrences in texts."""

import math
from collections.abc import Iterator
from itertools import accumulate, cycle, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.llm.alignment import compute_lcs_lengths
from sheafline.llm.words import (
    HASH_BASES,
    TokenizedTexts,
    to_list_array,
    split_normalized_words,
    slice_by_bytes,
)
from sheafline.operators.graphs import single_bit
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import skew_join
from sheafline.sources.scratch import materialize

# An n-gram is rare if the probability of its words co-occurring by chance is at most this.
_MAX_RANDOM_MATCH_PROB = 1e-7

# The rarest n-grams of each item, up to this fraction, are seeds regardless of that probability.
_MIN_SEED_SHARE = 1 / 3

# Each span of this many words in an item gets a seed that survives edits to every 2nd or 3rd word.
_PHASE_WORDS = 40

# Number of high hash bits used as an n-gram's bitmap slot. At one bit per slot, the bitmap is 4 MB.
_SLOT_BITS = 25

# Sentinel word hash under which the total word count is stored.
_TOTAL_COUNT_KEY = 0

# Matches a letter (plus combining marks) of a script written without spaces, or a full-width symbol.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]\p{M}*)"
    r"|[！-／：-＠［-｀｛-･]"
)

# Each n-gram's position, shape index and hash, plus a one-byte fingerprint for each of the eight
# words before and after it.
NGRAMS_SCHEMA = "array<struct<at: bigint, shape: bigint, gram: bigint, before: bigint, after: bigint>>"
_CONTEXT_OFFSETS = np.arange(8)


def tokenize_for_matching(texts: pa.Array) -> TokenizedTexts:
    """Tokenize with :func:`split_normalized_words`, splitting unspaced scripts into letters."""
    return split_normalized_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )


def build_seed_shapes(seed_words: int) -> list[tuple[int, ...]]:
    """Return each shape's word offsets: contiguous first, then skipping every 3rd or 2nd word."""
    step_patterns = (
        islice(cycle(pair), seed_words - 1) for pair in product((1, 2), repeat=2)
    )
    return sorted({tuple(accumulate(steps, initial=0)) for steps in step_patterns})


def extract_ngrams(
    words: TokenizedTexts, shapes: list[tuple], bitmap: np.ndarray | None = None
) -> pa.ListArray:
    """Return each text's n-grams of all shapes as :data:`NGRAMS_SCHEMA`.

    If ``bitmap`` is given, only n-grams whose slot bit is set are kept. The hash depends on the
    words but not the shape, so matches tolerate a substitution, insertion or deletion between them.
    """
    word_hashes, ngrams = words.hashes(), []

    def pack_context(context_starts: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        positions, (start, end) = (
            context_starts[:, None] + _CONTEXT_OFFSETS,
            words.offsets[[text_ids, text_ids + 1], None],
        )
        fingerprints = np.maximum(
            word_hashes.take(positions, mode="clip").astype(np.uint8), 1
        )
        return (
            (fingerprints * ((start <= positions) & (positions < end)))
            .view("<i8")
            .ravel()
        )

    for shape_id, shape in enumerate(shapes):
        ngram_hashes = np.zeros(max(len(word_hashes) - shape[-1], 0), np.uint64)
        for offset in shape:
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
            ngram_hashes *= np.uint64(HASH_BASES[0])
        starts = np.arange(len(ngram_hashes))
        if bitmap is not None:
            slot = (ngram_hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
            starts = np.flatnonzero(
                bitmap.take(slot >> 3) >> (slot.astype(np.uint8) & 7) & 1
            )
        text_ids = words.offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + shape[-1] < words.offsets[text_ids + 1]
        starts, text_ids = starts[in_bounds], text_ids[in_bounds]
        contexts = pack_context(starts - len(_CONTEXT_OFFSETS), text_ids), pack_context(
            starts + shape[-1] + 1, text_ids
        )
        columns = (
            text_ids,
            starts - words.offsets[text_ids],
            shape_id,
            ngram_hashes[starts].view(np.int64),
            *contexts,
        )
        ngrams.append(np.stack(np.broadcast_arrays(*columns)))
    ngrams = np.hstack(ngrams)
    text_ids, *fields = ngrams[:, np.argsort(ngrams[0], kind="stable")]
    offsets = text_ids.searchsorted(np.arange(len(words.offsets)))
    field_names = ["at", "shape", "gram", "before", "after"]
    return to_list_array(offsets, pa.StructArray.from_arrays(fields, field_names))


def count_common_neighbours(left_context: Column, right_context: Column) -> Column:
    """Sum the longest common subsequence lengths of two n-grams' ``before`` and ``after`` words."""

    @F.arrow_udf("int")
    def sum_lcs_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
        def unpack_context(packed: pa.Array) -> np.ndarray:
            return (
                packed.to_numpy()
                .astype("<i8")
                .view(np.uint8)
                .reshape(-1, len(_CONTEXT_OFFSETS))
            )

        pairs = zip(
            map(unpack_context, left.flatten()),
            map(unpack_context, right.flatten()),
            strict=True,
        )
        return pa.array(sum(compute_lcs_lengths(*pair) for pair in pairs), pa.int32())

    return sum_lcs_lengths(left_context, right_context)


def build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of seed slots, used to drop most n-grams before the shuffle."""
    slot = F.shiftrightunsigned("gram", 64 - _SLOT_BITS)
    bitmasks = (
        seeds.groupBy(F.shiftright(slot, 6))
        .agg(F.bit_or(single_bit(slot % 64)))
        .toArrow()
    )
    bitmap = np.zeros(2**_SLOT_BITS // 64, "<i8")
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bitmap.view(np.uint8)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per word hash, plus partial totals under ``_TOTAL_COUNT_KEY``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 2**21):
            hashes = (
                tokenize_for_matching(batch["text"][row_slice]).hashes().view(np.int64)
            )
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "count"]
            )
            yield pa.record_batch({"word": [_TOTAL_COUNT_KEY], "count": [len(hashes)]})


def select_rare_seeds(
    items: DataFrame,
    texts: DataFrame,
    shapes: list[tuple],
    min_words: int,
    max_items: float,
) -> DataFrame:
    """Select each item's rare n-grams and the rarest in every ``min_words`` window, with positions.

    Rarity is estimated from unigram frequencies over the whole corpus, because the frequency of the
    n-gram itself would hide the items that have leaked most often. N-grams shared by more than
    ``max_items`` items are only a fallback, and windows of boilerplate, which start at an item's
    ``idle_at`` positions, do not require a seed. An n-gram with a shape index beyond ``shapes``
    covers a whole item and is always a seed.
    """
    item_words = items.select("item", F.posexplode("words").alias("item_at", "word"))
    word_filter = BloomFilter(
        items.select(F.explode(F.array_append("words", _TOTAL_COUNT_KEY)))
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, count bigint"
    )
    by_word = word_filter.suspects(partial_counts, F.col("word")).groupBy("word")
    word_counts = materialize(by_word.agg(F.sum("count").alias("count")), "word-counts")
    n_words = (
        word_counts.where(F.col("word") == _TOTAL_COUNT_KEY)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )

    item_window = Window.partitionBy("item").orderBy("item_at")
    word_log_prob = F.log((F.coalesce("count", F.lit(0)) + 1) / (n_words + 1))
    shape_log_probs = (
        sum(F.lead("log_share", offset).over(item_window) for offset in shape)
        for shape in shapes
    )
    ngram_log_probs = (
        skew_join(item_words, word_counts, ["word"], "left")
        .withColumn("log_share", word_log_prob)
        .select("item", "item_at", F.array(*shape_log_probs).alias("by_shape"))
    )
    ngrams = items.select(
        "item",
        F.size("words").alias("n_words"),
        (F.size("idle_at") > 0).alias("has_idle"),
        F.inline("grams").alias("item_at", "shape", "gram", "before", "after"),
    )
    boilerplate_starts = items.select(
        "item", F.explode("idle_at").alias("item_at"), F.lit(True).alias("is_idle")
    )
    common_flags = ngrams.groupBy("gram").agg(
        (F.count_distinct("item") > max_items).alias("is_stock")
    )

    shape_window = Window.partitionBy("item", "shape")
    rarity = F.struct("is_stock", "log_chance")
    lookahead = max(min_words - len(shapes[0]), 0)
    rarest_ahead = F.min(rarity).over(
        shape_window.orderBy("item_at").rowsBetween(0, lookahead)
    )
    # An n-gram is the rarest in some window if it equals the largest minimum of those containing it.
    is_rarest = rarity == F.max("rarest").over(
        shape_window.orderBy("item_at").rowsBetween(-lookahead, 0)
    )
    rarity_rank = F.percent_rank().over(shape_window.orderBy(rarity))
    is_supplemental = (F.col("shape") == 0) & (rarity_rank <= _MIN_SEED_SHARE)
    # A shape survives edits to every 2nd or 3rd word only at every 2nd or 3rd start position.
    span_id = F.floor(F.col("item_at") / _PHASE_WORDS)
    for period in (2, 3):
        phase_window = Window.partitionBy(
            "item", "shape", span_id, F.col("item_at") % period
        )
        tolerant_shapes = [
            n
            for n, shape in enumerate(shapes)
            if len({i % period for i in shape}) < period
        ]
        is_supplemental |= F.col("shape").isin(tolerant_shapes) & (
            rarity == F.min(rarity).over(phase_window)
        )
    is_rare = ~F.col("is_stock") & (
        F.col("log_chance") <= math.log(_MAX_RANDOM_MATCH_PROB)
    )
    is_required = ((F.col("shape") == 0) & is_rarest) | (F.col("shape") >= len(shapes))
    is_supplemental &= ~(F.col("is_stock") & F.col("has_idle"))
    return (
        skew_join(ngrams, common_flags, ["gram"])
        .join(ngram_log_probs, ["item", "item_at"])
        .join(boilerplate_starts, ["item", "item_at"], "left")
        .repartition("item")
        .withColumn("log_chance", F.get("by_shape", "shape"))
        .withColumn("rarest", F.when(F.col("is_idle").isNull(), rarest_ahead))
        .withColumn("is_seed", is_rare | is_required | is_supplemental)
        .where("is_seed")
        .select(
            "gram",
            "item",
            "item_at",
            "n_words",
            F.struct("before", "after").alias("in_item"),
        )
    )
