"""Incremental ingestion of new files from a landing directory.

State is stored in two tables. ``positions`` is the checkpoint: one row per directory, with its
modification time (mtime) and the micro-batch (``instalment``) that last listed it. Directories with
an unchanged mtime are skipped. A late-arriving file updates its directory's mtime, however old the
directory is. ``listings`` has one version per micro-batch, with the files in the directories that
batch listed. To identify new files, previous listings are read only for changed directories.

Each call therefore costs one mtime lookup per directory, plus the work for whatever has changed.
Object stores have no directory mtimes, so the marker files from :mod:`sheafline.sources.landing`
are used instead.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.operators.skew import top_row_per_key
from sheafline.sources import landing
from sheafline.sources.published import (
    Layout,
    get_current_version,
    versions,
    write_version,
)
from sheafline.sources.scratch import materialize

_CHECKPOINT_FIELDS = (
    "folder string, modified bigint, instalment bigint, has_files boolean"
)
_LISTING_FIELDS = "folder string, name string, modified bigint, is_new boolean"

_CHECKPOINT_LAYOUT = Layout(sorted_by=["folder"])


def iter_micro_batches(
    spark: SparkSession, landing_dir: str, state_dir: str, list_all: bool = False
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_id, responses)`` micro-batches for files landed since the last call.

    A batch is committed when the next one is requested. If the caller stops before that, the next
    call first replays the same batch ID and responses. Only the very first batch may be empty. Set
    ``list_all`` when directory mtimes are unreliable, such as on a mounted object store, or when
    files may have been added to a directory without updating its marker file.
    """
    listings_table = f"{state_dir}/listings"
    checkpoint_table = f"{state_dir}/positions"
    is_replay = True
    while is_replay:
        last_version = get_current_version(spark, checkpoint_table)
        checkpoint = last_version and last_version.read(spark, _CHECKPOINT_FIELDS)
        batch_id = last_version.number + 1 if last_version else 0
        listing_dir = versions(spark, listings_table, batch_id).get(batch_id)
        is_replay = listing_dir is not None
        if not is_replay:
            entries = _list_changed_entries(
                spark, landing_dir, listings_table, checkpoint, list_all
            )
            if entries is None:
                return
            listing_dir = write_version(
                entries, listings_table, batch_id, _CHECKPOINT_LAYOUT
            )

        listing = spark.read.schema(_LISTING_FIELDS).parquet(listing_dir)
        new_files = listing.where(F.col("is_new") & F.col("name").isNotNull())
        if last_version is None or not new_files.isEmpty():
            yield batch_id, landing.read_entries(new_files, landing_dir)
        write_version(
            _advance_checkpoint(checkpoint, listing, batch_id),
            checkpoint_table,
            batch_id,
        )


def _list_changed_entries(
    spark: SparkSession,
    landing_dir: str,
    listings_table: str,
    checkpoint: DataFrame | None,
    list_all: bool,
) -> DataFrame | None:
    """Return changed directories and their files with an ``is_new`` flag, or None if unchanged."""
    if checkpoint is None:
        return landing.list_entries(spark, landing_dir).withColumn(
            "is_new", F.lit(True)
        )
    baseline = checkpoint.withColumn(
        "modified", F.when(F.lit(not list_all), F.col("modified"))
    )
    entries = materialize(
        landing.list_entries(spark, landing_dir, baseline), "changed-folders"
    )

    changed_dirs = entries.where(F.col("name").isNull()).join(
        checkpoint, "folder", "left"
    )
    previous_batch_id = F.when(F.col("has_files"), F.col("instalment"))
    dir_ranges = (
        changed_dirs.groupBy(previous_batch_id)
        .agg(F.min("folder"), F.max("folder"))
        .collect()
    )
    if not dir_ranges:
        return None
    dir_ranges = [row for row in dir_ranges if row[0] is not None]
    if not dir_ranges:
        return entries.withColumn("is_new", F.lit(True))

    batch_ids, min_dirs, max_dirs = zip(*dir_ranges, strict=True)
    listing_dirs = versions(spark, listings_table, *batch_ids)
    known_entries = (
        spark.read.schema(_LISTING_FIELDS)
        .parquet(*(listing_dirs[batch_id] for batch_id in batch_ids))
        .where(F.col("folder").between(min(min_dirs), max(max_dirs)))
        .select("folder", "name", F.lit(False).alias("is_new"))
    )
    return entries.join(known_entries.distinct(), ["folder", "name"], "left").fillna(
        {"is_new": True}
    )


def _advance_checkpoint(
    checkpoint: DataFrame | None, listing: DataFrame, batch_id: int
) -> DataFrame:
    """Return the checkpoint with this micro-batch's directories upserted."""
    updates = listing.groupBy("folder").agg(
        F.max("modified").alias("modified"),
        F.lit(batch_id).cast("bigint").alias("instalment"),
        (F.count("name") > 0).alias("has_files"),
    )
    if checkpoint is None:
        return updates
    return top_row_per_key(checkpoint.unionByName(updates), ["folder"], "instalment")
