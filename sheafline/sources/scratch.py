"""Intermediate tables, kept in shared storage so that they survive executor loss.

Writing a table truncates the lineage as ``checkpoint()`` does. Unlike a checkpoint, it supports
column pruning and gives Spark accurate size statistics for join planning, whereas an inherited
estimate would compound with every iteration of a loop.
"""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from sheafline.session import is_local

log = logging.getLogger(__name__)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless run locally."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sheafline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_root(spark)}/sheafline/{prefix}-{uuid.uuid4().hex}"


class ScratchTables:
    """The intermediate tables of one computation."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)
        self._tables: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        table_path = f"{self._folder}/{len(self._tables)}"
        df.write.parquet(table_path)
        self._tables.append(table_path)
        log.info("Saved %s", table_path)
        return self._spark.read.schema(df.schema).parquet(table_path)

    def read_all(self) -> DataFrame:
        """Return the union of all tables saved so far. They must have the same columns."""
        return self._spark.read.parquet(*self._tables)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Save ``df`` as a scratch table so that it can be reused without recomputation."""
    return ScratchTables(df.sparkSession, prefix).save(df)
