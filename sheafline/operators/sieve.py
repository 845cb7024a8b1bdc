"""Pre-filters that avoid shuffling large rows when only a few of them need it."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, which caps its broadcast size at about 50 MB.
_BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3


class BloomFilter:
    """A fixed-size Bloom filter built from a single-column DataFrame.

    There are no false negatives. The false positive rate is about 0.1% at one million keys and
    keeps rising beyond ten million, until the filter is still correct but saves no work. As in a
    join, a null key never matches, but a struct with a null field can.
    """

    def __init__(self, keys: DataFrame):
        (field,) = keys.schema
        self._key_type = field.dataType
        word_index, bitmask = self._place(keys[0])
        self._words = keys.groupBy(word_index.alias("_sieve_word")).agg(
            F.bit_or(bitmask).alias("_sieve_bits")
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key.cast(self._key_type))
        bitmask = F.lit(0).cast("bigint")
        for shift in range(0, 6 * _BITS_PER_KEY, 6):
            bit = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            )
        return F.pmod(F.shiftright(key_hash, 32), F.lit(_BLOOM_FILTER_WORDS)), bitmask

    def _sift(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        word_index, bitmask = self._place(key)
        words_df = F.broadcast(self._words.alias("_sieve"))
        is_set = key.isNotNull() & (
            F.col("_sieve._sieve_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(
            words_df, (F.col("_sieve._sieve_word") == word_index) & is_set, how
        )

    def suspects(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key might be in the filter, without shuffling ``df``."""
        return self._sift(df, key, "left_semi")

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the filter."""
        return self._sift(df, key, "left_anti")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ID, keeping all rows with a null ID.

    Duplicate IDs are found by scanning only the ID column. Only rows that might have such an ID are
    shuffled, after map-side deduplication.
    """
    key = F.col(id_col)
    id_counts = df.where(key.isNotNull()).groupBy(id_col).count()
    duplicate_ids = BloomFilter(id_counts.where(F.col("count") > 1).select(id_col))
    return duplicate_ids.others(df, key).union(
        duplicate_ids.suspects(df, key).dropDuplicates([id_col])
    )


def within_range_of(
    existing_df: DataFrame, incoming_df: DataFrame, id_col: str
) -> DataFrame:
    """Filter ``existing_df`` to the ID range of ``incoming_df``, outside which no row can match.

    The bounds are pushed down to the scan. If IDs increase over time, this skips the data written
    by earlier loads.
    """
    min_id, max_id = incoming_df.agg(F.min(id_col), F.max(id_col)).first()
    return existing_df.where(F.col(id_col).between(min_id, max_id))


def deduplicate_within_batches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, reducing heavy duplication without a shuffle."""
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(first_indices.combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
