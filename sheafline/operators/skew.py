"""Windows, joins and pair generation that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.session import get_shuffle_partitions
from sheafline.sources.scratch import materialize

# monotonically_increasing_id() shifts the partition ID left by this many bits.
_TASK_BITS = 33

# A fine-grained quantile block holds at most 4,096 rows.
_QUANTILE_BLOCK_BITS = 12

# Switch from fixed to quantile blocks if a window partition might exceed this many rows or
# block summaries.
_MAX_WINDOW_ROWS = 4096


@dataclass(frozen=True)
class PrefixAggregate:
    """An aggregate that can be computed per block of a sequence and then merged.

    Null values are ignored, and the aggregate of an empty input is null.
    """

    value: Column
    in_window: Callable[[Column], Column]
    in_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> PrefixAggregate:
    """Return a prefix aggregate for the running sum."""
    return PrefixAggregate(
        value,
        in_window=F.sum,
        in_group=lambda values, _: F.sum(values),
        combine=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    )


def highest(value: Column) -> PrefixAggregate:
    """Return a prefix aggregate for the running maximum."""
    return PrefixAggregate(
        value,
        in_window=F.max,
        in_group=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def first_non_null(value: Column) -> PrefixAggregate:
    """Return a prefix aggregate for the first non-null value."""
    return PrefixAggregate(
        value,
        in_window=lambda values: F.first(values, ignorenulls=True),
        in_group=lambda values, order: F.min_by(
            values, F.when(values.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def last_non_null(value: Column) -> PrefixAggregate:
    """Return a prefix aggregate for the last non-null value."""
    return PrefixAggregate(
        value,
        in_window=lambda values: F.last(values, ignorenulls=True),
        in_group=lambda values, order: F.max_by(
            values, F.when(values.isNotNull(), order)
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class Ordering:
    """Partition keys and sort order for a window, plus how to split large partitions into blocks.

    ``by`` must be unique within a key, and none of these columns may be null. ``blocks`` are listed
    from coarse to fine; compared as a tuple, they must be non-decreasing in sort order. If
    ``blocks`` is ``None``, rows are split at their quantiles. That costs a sort and a materialized
    table, but gives balanced blocks for any data distribution.
    """

    keys: Sequence[str]
    by: Sequence[str]
    blocks: Sequence[Column] | None = None


def rebalance_if_sparse(ordering: Ordering, df: DataFrame) -> Ordering:
    """Return the ordering, switching to quantile blocks if the sort values are sparse.

    Fixed value ranges make blocks at no extra cost. With sparse values, however, each row gets its
    own block, so a single task would have to process one summary for every row of a key.
    """
    (n_blocks,) = df.agg(F.count_distinct(ordering.blocks[0])).first()
    return (
        ordering
        if n_blocks <= _MAX_WINDOW_ROWS
        else Ordering(ordering.keys, ordering.by)
    )


def rebalance_if_skewed(ordering: Ordering, df: DataFrame) -> Ordering:
    """Return the ordering, switching to quantile blocks if any finest-level block is too large.

    Coarse blocks are checked first, since there are few of them and they usually rule out skew.
    """
    for depth in range(1, len(ordering.blocks) + 1):
        block_sizes = df.groupBy(*ordering.keys, *ordering.blocks[:depth]).count()
        if block_sizes.where(F.col("count") > _MAX_WINDOW_ROWS).isEmpty():
            return ordering
    return Ordering(ordering.keys, ordering.by)


def in_sequence(df: DataFrame, *order: str) -> DataFrame:
    """Add an increasing, non-consecutive ``_seq`` column in the given sort order, nulls first.

    Range partitioning on sampled quantiles spreads the sort of a hot key across many tasks. The
    result is materialized because resampling would produce different sequence numbers.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumn("_seq", F.monotonically_increasing_id()), "in-sequence"
    )


def quantile_blocks() -> list[Column]:
    """Return the coarse and fine block IDs for the output of :func:`in_sequence`."""
    return [F.shiftright("_seq", bits) for bits in (_TASK_BITS, _QUANTILE_BLOCK_BITS)]


def with_prefix_aggregates(
    df: DataFrame, ordering: Ordering, **aggregates: PrefixAggregate
) -> DataFrame:
    """Add one column per aggregate, computed over all preceding rows with the same key.

    This is equivalent to a window frame from unbounded preceding to the previous row, but avoids
    sorting an entire key in one task. Each block gets its own window, and one summary row per block
    carries the aggregates forward to later blocks. A key that fits in one block needs no carry.
    """
    if ordering.blocks is None:
        sequenced_df = in_sequence(df, *ordering.keys, *ordering.by)
        quantile_ordering = Ordering(ordering.keys, ["_seq"], quantile_blocks())
        return with_prefix_aggregates(
            sequenced_df, quantile_ordering, **aggregates
        ).drop("_seq")

    aggregates = {**aggregates, "_rows_before": total(F.lit(1))}
    block_cols = {
        f"_block_{level}": block for level, block in enumerate(ordering.blocks)
    }
    value_cols = {f"_own_{name}": agg.value for name, agg in aggregates.items()}
    staged_df = df.withColumns({**block_cols, **value_cols})
    # Spark infers this filter only for the summaries. Applying it up front lets both sides of the
    # join share a scan.
    for column in (*ordering.keys, *ordering.by, *list(block_cols)[:-1]):
        staged_df = staged_df.where(F.col(column).isNotNull())
    result_df = _aggregate_blocks(
        staged_df,
        [*ordering.keys, *block_cols],
        ordering.by,
        len(block_cols),
        aggregates,
    )
    return result_df.drop("_rows_before", *block_cols, *value_cols)


def _aggregate_blocks(
    df: DataFrame,
    block: list[str],
    order_cols: Sequence[str],
    levels: int,
    aggregates: dict[str, PrefixAggregate],
) -> DataFrame:
    """Compute prefix aggregates within each block, then merge in those of the preceding blocks."""
    window = (
        Window.partitionBy(*block)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_cols = {name: F.col(f"_own_{name}") for name in aggregates}
    windowed_df = df.withColumns(
        {
            name: agg.in_window(value_cols[name]).over(window)
            for name, agg in aggregates.items()
        }
    )
    if levels == 0:
        return windowed_df

    order = F.col(order_cols[0]) if len(order_cols) == 1 else F.struct(*order_cols)
    summary_df = df.groupBy(*block).agg(
        *(
            agg.in_group(value_cols[name], order).alias(f"_own_{name}")
            for name, agg in aggregates.items()
        )
    )
    carry_names = {name: f"_carried_{name}" for name in aggregates}
    carry_df = (
        _aggregate_blocks(summary_df, block[:-1], block[-1:], levels - 1, aggregates)
        .where(F.col("_rows_before") > 0)
        .select(*block, *(F.col(name).alias(carry_names[name]) for name in aggregates))
    )
    combined_cols = {
        name: agg.combine(F.col(carry_names[name]), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        windowed_df.join(carry_df, block, "left")
        .withColumns(combined_cols)
        .drop(*carry_names.values())
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Joining to an
    aggregate, or aggregating afterwards, on the same keys prevents this. Packing the join keys into
    a struct gives the join its own partitioning, so the split is always allowed. Spark can still
    broadcast the lookup table if it is small enough. The join is null-safe: null matches null.

    Exact duplicates compress so well that AQE splits them only coarsely, so deduplicate first
    unless the join itself discards most rows.
    """
    join_key = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key).join(keyed_lookup_df, "_key", how).drop("_key")
    )


def skew_join_without_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` as a sort-merge join, for tables that both grow with the input.

    Every broadcast passes through the driver. Spark decides on each one independently, based on
    compressed size, so a loop would otherwise collect its tables to the driver on every iteration.
    """
    return skew_join(df, lookup_df.hint("merge"), keys, how)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], *rank_cols: Column | str
) -> DataFrame:
    """Return the highest-ranked row for each key; nulls rank lowest.

    Uses an aggregate instead of a window, so each task shuffles only its own top row per key.
    """
    value_cols = [column for column in df.columns if column not in keys]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*rank_cols)).alias("_best")
    return df.groupBy(*keys).agg(top_row).select(*keys, "_best.*")


def explode_pairs(df: DataFrame, array_col: str, tile_size: int = 64) -> DataFrame:
    """Explode a sorted array of distinct elements into one row per (``low``, ``high``) pair.

    Use only for reports that output the pairs themselves. Long arrays are split into tiles, and the
    tile pairs are shuffled before being exploded, so no row expands to more than ``tile_size``
    squared pairs and no single task has to process an entire long array.
    """
    other_cols = [column for column in df.columns if column != array_col]
    size = F.size(array_col)
    short_arrays_df = df.where(size.between(2, tile_size)).select(
        *other_cols, F.col(array_col).alias("_lows"), F.col(array_col).alias("_highs")
    )
    long_arrays_df = (
        df.where(size > tile_size)
        .withColumn("_low_at", F.explode(F.sequence(F.lit(1), size, F.lit(tile_size))))
        .withColumn(
            "_high_at", F.explode(F.sequence(F.col("_low_at"), size, F.lit(tile_size)))
        )
        .select(
            *other_cols,
            F.slice(array_col, F.col("_low_at"), tile_size).alias("_lows"),
            F.slice(array_col, F.col("_high_at"), tile_size).alias("_highs"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "_lows", "_highs")
    )
    return (
        short_arrays_df.unionByName(long_arrays_df)
        .select(*other_cols, "_highs", F.explode("_lows").alias("low"))
        .select(*other_cols, "low", F.explode("_highs").alias("high"))
        .where(F.col("low") < F.col("high"))
    )
