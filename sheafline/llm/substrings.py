"""Substring deduplication: remove passages repeated in a corpus, using Rabin-Karp hashing."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.llm.frames import join_sparse, document_key, make_text_udf, text_or_empty
from sheafline.llm.repeats import Fingerprints, Repeats, find_repeats
from sheafline.llm.words import (
    HASH_BASES,
    NON_WHITESPACE,
    to_list_array,
    offsets_to_segment_ids,
    rolling_hashes,
    split_words,
    find_window_starts,
)
from sheafline.sources.scratch import materialize

_INTERVALS_SCHEMA = "array<struct<first_word: bigint, end_word: bigint>>"


def find_repeated_intervals(docs: DataFrame, window: int) -> DataFrame:
    """Return the maximal word ``intervals`` covered by repeated windows, per :func:`document_key`.

    Word positions are 0-based and ``end_word`` is exclusive. Documents without repeats are omitted.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")

    def fingerprint_windows(texts: pa.Array) -> Fingerprints:
        words = split_words(texts, NON_WHITESPACE)
        word_hashes = words.hashes()
        starts, offsets = find_window_starts(words, window)
        window_hashes = (
            rolling_hashes(word_hashes, starts, window, base) for base in HASH_BASES
        )
        return Fingerprints(np.diff(offsets), *window_hashes)

    def merge_windows(repeats: Repeats) -> dict[str, pa.Array]:
        starts = repeats.places
        text_ids = offsets_to_segment_ids(repeats.offsets)
        is_interval_start = (np.diff(text_ids, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > window
        )
        bounds = {
            "first_word": starts[is_interval_start],
            "end_word": starts[np.roll(is_interval_start, -1)] + window,
        }
        offsets = np.searchsorted(np.flatnonzero(is_interval_start), repeats.offsets)
        return {
            "intervals": to_list_array(
                offsets, pa.record_batch(bounds).to_struct_array()
            )
        }

    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeats_df = find_repeats(
        texts,
        n_bytes,
        fingerprint_windows,
        merge_windows,
        f"intervals {_INTERVALS_SCHEMA}",
    )
    return repeats_df.where(F.size("intervals") > 0).distinct()


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, both within and across texts. Repeats are detected on the original input only.

    Returns one row per input row with ``doc_id``, the removed ``intervals``, the original
    ``n_words``, ``n_removed``, and the remaining ``text`` with its whitespace preserved. Null text
    is treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as
    repeats, ids may be null, and other columns are ignored. Only modified texts are shuffled.
    """
    repeats_df = materialize(find_repeated_intervals(docs, window), "repeated-passages")
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    intervals = F.coalesce("intervals", F.array().cast(_INTERVALS_SCHEMA))
    remove_udf = make_text_udf(
        _cut_out, "n_words bigint, n_removed bigint, text string"
    )
    return join_sparse(texts, repeats_df, "left").select(
        "key.doc_id",
        intervals.alias("intervals"),
        F.inline(F.array(remove_udf("text", intervals))),
    )


def _cut_out(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    """Remove each word interval and its trailing whitespace from the corresponding text."""
    words = split_words(texts, NON_WHITESPACE)
    cleaned_texts = []
    n_removed = np.zeros(len(texts), np.int64)
    for row, row_intervals in enumerate(intervals.to_pylist()):
        segments = []
        cursor = words.text_starts[row]
        text_end = words.text_starts[row + 1] - 1
        word_starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
        for interval in row_intervals:
            start = interval["first_word"]
            end = interval["end_word"]
            segments.append(words.data[cursor : word_starts[start]])
            cursor = word_starts[end] if end < len(word_starts) else text_end
            n_removed[row] += end - start
        cleaned_texts.append(b"".join([*segments, words.data[cursor:text_end]]))
    text = pa.array(cleaned_texts, pa.binary()).view(pa.string())
    fields = {"n_words": words.counts, "n_removed": n_removed, "text": text}
    return pa.record_batch(fields).to_struct_array()
