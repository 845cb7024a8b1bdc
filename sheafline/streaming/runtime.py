"""Helpers for running streaming queries and deduplicating streams."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sheafline.operators.sieve import deduplicate_within_batches
from sheafline.session import (
    changed_settings,
    is_local,
    path_exists,
    get_shuffle_partitions,
)

# Marker file that the producer writes to an input directory to signal the end of input.
CLOSED_MARKER = "_CLOSED"

# State is kept on disk, since a stream that accepts arbitrarily late data can never evict it.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise every store preallocates megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # With this format, a join uses one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class PollingConfig:
    """The polling interval and stop conditions of a stream.

    Without ``poll_seconds``, the stream processes the available input and stops. Otherwise it polls
    at that interval until it is drained and either ``input_dir`` is closed or ``is_done`` is true.
    """

    input_dir: str | None = None
    poll_seconds: float | None = None
    is_done: Callable[[], bool] = lambda: False

    def is_closed(self, spark: SparkSession) -> bool:
        """Return whether the stream should stop after the currently available input."""
        return self.poll_seconds is None or path_exists(
            spark, f"{self.input_dir}/{CLOSED_MARKER}"
        )

    def repeat(self, spark: SparkSession, ingest: Callable[[], None]) -> None:
        """Poll a source that Spark cannot monitor, calling ``ingest`` until the input is closed."""
        while not self.is_closed(spark):
            ingest()
            time.sleep(self.poll_seconds)
        ingest()


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, however late the duplicates arrive. The state holds only keys.

    A streaming ``dropDuplicates`` shuffles before it drops anything, so one task would receive all
    duplicates of a row unless they were first reduced within batches.
    """
    return deduplicate_within_batches(stream_df, key_columns).dropDuplicates(
        list(key_columns)
    )


def build_run_range_filter(batch: DataFrame) -> Column:
    """Build a predicate covering the ranges of run IDs in a batch.

    Run IDs increase over time and Spark pushes the ranges down to the scan. This skips the stored
    state of long-finished runs, including those between a late row's run and the current ones.
    """
    run_id = F.col("harvest_id")
    (latest_run_id,) = batch.agg(F.max(run_id)).first()
    # Four buckets per doubling of age give at most 256 ranges.
    age_bucket = F.floor(4 * F.log2(F.lit(latest_run_id).cast("double") - run_id + 1))
    ranges = batch.groupBy(age_bucket).agg(F.min(run_id), F.max(run_id)).collect()
    return reduce(
        or_,
        (run_id.between(min_id, max_id) for _, min_id, max_id in ranges),
        F.lit(False),
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to several tables. Lost blocks are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def run_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    polling: PollingConfig = PollingConfig(),
) -> None:
    """Resume from the checkpoint and call ``write_batch`` on each micro-batch until polling ends.

    After a restart, the last batch may be replayed to ``write_batch``.
    """
    run_stream(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(write_batch),
        output_dir,
        polling,
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    polling: PollingConfig,
) -> None:
    """Start a query from the checkpoint in ``output_dir`` and block until polling ends."""
    if polling.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(1000 * polling.poll_seconds)} milliseconds"
        )
    # A query copies the session configuration when it starts.
    with changed_settings(spark, _get_stream_settings(spark)):
        query = writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()
    try:
        if polling.poll_seconds is None:
            query.awaitTermination()
        else:
            _poll_until_closed(spark, query, polling)
    finally:
        query.stop()


def _poll_until_closed(
    spark: SparkSession, query: StreamingQuery, polling: PollingConfig
) -> None:
    while query.isActive and not polling.is_closed(spark):
        query.processAllAvailable()
        if polling.is_done():
            break
    # The first call may return after a file listing that began before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that default to RocksDB and, in local mode, cap stores at one per core."""
    settings = {} if spark.conf.get(_STATE_STORE, None) else dict(_ROCKSDB_SETTINGS)
    if is_local(spark):
        n_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    return settings
