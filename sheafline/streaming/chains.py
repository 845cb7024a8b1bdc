"""Apply the progress rule to late, duplicate or out-of-order pages.

State is kept in tables rather than a per-key state store because of skew: one chain may account for
a large share of all pages, and any number of them may be blocked by a page that never arrives.
Tables keep these pages distributed across tasks and allow reuse of the batch jobs' operators.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions.text import null_to_zero
from sheafline.operators import progress
from sheafline.operators.skew import highest, with_prefix_aggregates, skew_join
from sheafline.protocol import CHAIN_KEY, PAGE_KEY
from sheafline.sources.published import run_concurrently
from sheafline.streaming import tables
from sheafline.streaming.runtime import cached, build_run_range_filter

_INPUT_COLUMNS = (*PAGE_KEY, *progress.get_rule_input_columns(repaired=True))
_RESULT_COLUMNS = ("outcome", "seen", "expected")


def evaluate_batch(
    output_dir: str, page_log_df: DataFrame, batch_id: int, *, repaired: bool
) -> None:
    """Evaluate the pages that a micro-batch makes ready, and buffer the out-of-order ones.

    Only state from earlier batches is read, so replaying a batch produces the same rows.
    """
    spark = page_log_df.sparkSession
    run_filter = build_run_range_filter(page_log_df)
    heads_table = tables.heads(output_dir)
    buffer_table = tables.early_pages(output_dir)
    all_heads_df = heads_table.read(spark, before=batch_id)
    advanced_df = advance_chains(
        page_log_df.select(*_INPUT_COLUMNS).distinct(),
        all_heads_df.where(run_filter),
        buffer_table.read(spark, before=batch_id).where(run_filter),
        repaired=repaired,
    )

    def prune_buffer(buffered_df: DataFrame) -> DataFrame:
        return _filter_pending_pages(buffered_df, all_heads_df).select(*_INPUT_COLUMNS)

    with cached(advanced_df) as pages_df:
        evaluated_df = pages_df.where("ready").select(
            *PAGE_KEY, *_RESULT_COLUMNS, "current_size"
        )
        out_of_order_df = pages_df.where(~F.col("ready") & ~F.col("stored")).select(
            *_INPUT_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: tables.outcomes(output_dir).append(
                evaluated_df.drop("current_size"), batch_id
            ),
            lambda: heads_table.upsert(heads_table.fold(evaluated_df), batch_id),
            lambda: buffer_table.upsert(out_of_order_df, batch_id, prune_buffer),
        )


def advance_chains(
    incoming_df: DataFrame,
    heads_df: DataFrame,
    buffered_df: DataFrame,
    *,
    repaired: bool
) -> DataFrame:
    """Advance each chain from its head, the last page evaluated so far.

    A page is ``ready``, and has its outcome, once all preceding pages have arrived. Buffered pages
    are reprocessed, flagged as ``stored``, only if their chain's next expected page has arrived.
    Pages that were already evaluated, or that come after the end of their chain, are dropped.
    """
    incoming_df = _filter_pending_pages(incoming_df, heads_df)
    unblocked_chains_df = incoming_df.where(F.col("page_seq") == F.col("due")).select(
        *CHAIN_KEY
    )
    resumed_df = _filter_pending_pages(
        skew_join(buffered_df, unblocked_chains_df, CHAIN_KEY, "left_semi"), heads_df
    )
    pages_df = (
        incoming_df.withColumn("stored", F.lit(False))
        .unionByName(resumed_df.withColumn("stored", F.lit(True)))
        .groupBy(*incoming_df.columns)
        .agg(F.bool_or("stored").alias("stored"))
    )

    initial_state = null_to_zero("head_seen"), F.col("head_expected")
    ordering = progress.dense_page_ordering()
    evaluated_df = progress.apply_progress_rule(
        pages_df, ordering, repaired=repaired, start=initial_state
    )
    evaluated_df = evaluated_df.withColumn(
        "ready", F.col("page_seq") - F.col("due") == F.col("place") - 1
    )
    ended_agg = highest(F.col("ready") & progress.is_terminal_outcome())
    return (
        with_prefix_aggregates(evaluated_df, ordering, ended=ended_agg)
        .where(~F.col("ended").eqNullSafe(True))
        .select(*_INPUT_COLUMNS, *_RESULT_COLUMNS, "current_size", "ready", "stored")
    )


def _filter_pending_pages(pages_df: DataFrame, heads_df: DataFrame) -> DataFrame:
    """Return the pending pages with their chain's state and next expected page number (``due``)."""
    chain_state_df = heads_df.select(
        *CHAIN_KEY,
        (F.col("page_seq") + 1).alias("due"),
        F.col("current_size").alias("head_seen"),
        F.col("expected").alias("head_expected"),
        progress.is_terminal_outcome().alias("over"),
    )
    joined_df = skew_join(pages_df, chain_state_df, CHAIN_KEY, "left").fillna(
        {"due": 0, "over": False}
    )
    return joined_df.where(~F.col("over") & (F.col("page_seq") >= F.col("due"))).drop(
        "over"
    )
