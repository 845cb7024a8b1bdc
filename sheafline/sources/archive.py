"""An append-only log archive, deduplicated and bucketed by row ID.

Each row is shuffled only once, at ingestion. That shuffle serves deduplication, the anti-join
against archived IDs and the bucketed write. Archived IDs are read without a shuffle, and only
within the range of the incoming IDs. Readers need neither a filter nor a shuffle, regardless of
the log's size.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators.sieve import deduplicate_within_batches, within_range_of
from sheafline.session import resolve_hadoop_path, get_shuffle_partitions
from sheafline.sources import published
from sheafline.sources.published import Version


def append_to_archive(
    df: DataFrame, table: str, row_id: str, num_buckets: int | None = None
) -> DataFrame:
    """Atomically append rows whose IDs are not yet archived and return the full archive.

    Every row must have an ID, and rows with the same ID are treated as duplicates. The first call
    fixes ``num_buckets``, which defaults to the session's number of shuffle partitions.
    """
    spark = df.sparkSession
    base = published.get_current_version(spark, table)
    if base and "buckets" not in base.note:
        raise ValueError(f"{table} holds a table that is no archive.")
    num_buckets = (
        base.note["buckets"] if base else num_buckets or get_shuffle_partitions(spark)
    )

    # Deduplicate map-side first so that a heavily duplicated ID does not skew one bucket.
    new_df = (
        deduplicate_within_batches(df, [row_id])
        .repartition(num_buckets, row_id)
        .dropDuplicates([row_id])
    )
    if base:
        archived_ids = within_range_of(
            _read_bucketed_ids(spark, base, row_id), df, row_id
        )
        new_df = new_df.join(archived_ids.hint("merge"), row_id, "left_anti")

    version = published.new_version(table, published.next_version_number(spark, table))
    with _temporary_table_name(spark) as name:
        writer = new_df.write.bucketBy(num_buckets, row_id).sortBy(row_id)
        writer.saveAsTable(
            name, "parquet", path=_qualify_location(spark, f"{version.folder}/rows")
        )
    parts = [*(base.parts if base else []), f"{version.name}/rows"]
    committed = published.seal(
        spark, version, parts=parts, buckets=num_buckets, distinct=True
    )
    return committed.read(spark, df.schema)


def _read_bucketed_ids(spark: SparkSession, version: Version, row_id: str) -> DataFrame:
    """Read the archived IDs through a catalog table so that Spark can use their bucketing."""
    location = _qualify_location(
        spark, f"{version.table}/{{{','.join(version.parts)}}}"
    )
    bucket_clause = f"CLUSTERED BY ({row_id}) INTO {version.note['buckets']} BUCKETS"
    with _temporary_table_name(spark) as name:
        ddl = f"CREATE TABLE {name} ({row_id} bigint) USING parquet {bucket_clause}"
        spark.sql(f"{ddl} LOCATION :location", {"location": location})
        return spark.table(name)


def _qualify_location(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since the catalog resolves relative paths against the warehouse."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit.

    Spark stores bucketing metadata only in the catalog. Dropping an external table keeps its files.
    """
    name = f"sheafline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
