"""Readers for the input tables.

A table is read from ``NAME.parquet``, a file or a directory, until a job publishes it as ``NAME``
in the same parent directory. The published table then takes precedence, so that one job's output
can be the next job's input and a store can be merged in place.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sheafline.operators.sieve import deduplicate_by_id
from sheafline.session import resolve_hadoop_path
from sheafline.sources.published import get_current_version
from sheafline.sources.schemas import LOG_ID_COLUMNS, TABLES

# Default micro-batch input limit, so that a large backlog is processed incrementally.
_BATCH_BYTES_PER_CORE = 128 * 2**20
UNLIMITED_BATCH_BYTES = 2**62

# Maximum number of duplicate IDs to broadcast (about 100 MB).
_MAX_BROADCAST_IDS = 2**21


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the current version of a table."""
    schema = StructType.fromDDL(TABLES[table_name])
    if version := get_current_version(spark, f"{input_dir}/{table_name}"):
        return version.read(spark, schema).select(*schema.names)
    return (
        spark.read.schema(schema)
        .parquet(f"{input_dir}/{table_name}.parquet")
        .select(*schema.names)
    )


def is_deduplicated(spark: SparkSession, input_dir: str, table_name: str) -> bool:
    """Return whether the log was published by a job that appends each row exactly once."""
    version = get_current_version(spark, f"{input_dir}/{table_name}")
    return bool(version and version.note.get("distinct"))


def read_distinct(
    spark: SparkSession, input_dir: str, table_name: str, *columns: str
) -> DataFrame:
    """Read and deduplicate a log with large rows, selecting its ID and ``columns`` (default: all).

    Large columns are scanned once and not shuffled. Archives are already deduplicated. In a raw
    log, duplicates are detected from the IDs alone and then filtered out by file path and row
    index. Duplicate rows are shuffled only if millions of IDs are duplicated.
    """
    df = read_table(spark, input_dir, table_name)
    id_column = LOG_ID_COLUMNS[table_name]
    columns = list(dict.fromkeys([id_column, *(columns or df.columns)]))
    if is_deduplicated(spark, input_dir, table_name):
        return df.select(*columns)

    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    with_position_df = df.select(*columns, position_hash.alias("_place"))
    duplicate_ids_df = (
        with_position_df.groupBy(F.col(id_column).alias("_id"))
        .agg(F.min("_place").alias("_kept"), F.count(id_column).alias("_n_copies"))
        .where(F.col("_n_copies") > 1)
    )
    if duplicate_ids_df.count() > _MAX_BROADCAST_IDS:
        return deduplicate_by_id(df.select(*columns), id_column)
    is_duplicate = (F.col(id_column) == F.col("_id")) & (
        F.col("_place") != F.col("_kept")
    )
    return with_position_df.join(
        F.broadcast(duplicate_ids_df), is_duplicate, "left_anti"
    ).drop("_place")


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int | None
) -> DataStreamReader:
    """Build a reader for all new files, regardless of age, in batches of about ``batch_bytes``."""
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default Spark ignores new files more than a week older than the latest one it has seen.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options)


def stream_table(
    spark: SparkSession, input_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream. Rows rewritten by a new version are delivered again."""
    # A stream's source cannot be a single file or a directory that varies by run, so use a glob.
    location = f"{input_dir}/{table_name}.parquet"
    file_system, path = resolve_hadoop_path(spark, location)
    if version := get_current_version(spark, f"{input_dir}/{table_name}"):
        location = f"{version.table}/{{{','.join(version.parts)}}}"
    elif file_system.isFile(path):
        location = f"{input_dir}/{{{table_name}.parquet}}"
    return build_file_stream_reader(spark, TABLES[table_name], batch_bytes).parquet(
        location
    )
