"""Versioned output tables with atomic replacement.

Every write goes to a new directory ``TABLE/vNUMBER-ID``, which is committed once Spark writes its
``_SUCCESS`` marker. Readers use the latest committed version. An interrupted job therefore exposes
no partial output, the previous version stays readable until the new one is committed, and a rerun
supersedes its earlier output. Nothing is ever overwritten or deleted.

An incremental version does not need to rewrite unchanged data. Its metadata (``note``) lists the
table's ``parts``, which may be directories or files from earlier versions.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheafline.session import resolve_hadoop_path, path_exists
from sheafline.sources.scratch import new_scratch_path

T = TypeVar("T")

log = logging.getLogger(__name__)

# Preserve microseconds, which JSON timestamps lose by default.
_JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

_METADATA_FILE = "_note.json"


@dataclass(frozen=True)
class Layout:
    """A table's file format and optional partition column (``folder_column``).

    Partition directories are named ``LABEL=VALUE``, and the source column is kept in the data
    files. ``rebalance`` adds a shuffle that compacts each small partition into one file, while
    large partitions are still written by multiple tasks. It is not worth the cost for only a few
    partitions. ``sorted_by`` sets the sort order within files, and ``options`` go to the writer.
    """

    file_format: str = "parquet"
    folder_column: str | None = None
    folder_label: str | None = None
    rebalance: bool = True
    sorted_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = Layout()
JSON_LINES = Layout("json")
PARQUET_BY_SET = Layout("parquet", "set_spec", "set")
JSON_LINES_BY_SET = Layout("json", "set_spec", "set")


def partition_folder_name(value: Column) -> Column:
    """Return the partition value if it is safe on all file systems, otherwise its SHA-256 hash."""
    return F.when(value.rlike(r"\A[!-~]{1,80}\z"), value).otherwise(F.sha2(value, 256))


@dataclass(frozen=True)
class Version:
    """A table version: its directory and its metadata (``note``), which may be empty."""

    folder: str
    note: Mapping = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The zero-based version number."""
        return int(self.folder.rpartition("/v")[2].partition("-")[0])

    @property
    def table(self) -> str:
        """The table's root directory, which contains all versions."""
        return self.folder.rpartition("/")[0]

    @property
    def name(self) -> str:
        """The base name of the version directory."""
        return self.folder.rpartition("/")[2]

    @property
    def parts(self) -> list[str]:
        """The data directories or files, relative to the table root. These must not be expired."""
        return self.note.get("parts") or [self.name]

    def read(
        self,
        spark: SparkSession,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read this version, optionally restricted to the given ``parts``."""
        selected_parts = self.parts if parts is None else parts
        paths = [f"{self.table}/{_escape_glob(part)}" for part in selected_parts]
        if not paths:
            return empty_table(spark, schema)
        # Treat LABEL=VALUE directories from multiple versions as partitions of a single table.
        options = {"basePath": self.table, "ignoreInvalidPartitionPaths": "true"}
        return spark.read.load(
            paths, file_format, schema, **(options if self.note else {})
        )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def versions(spark: SparkSession, table: str, *numbers: int) -> dict[int, str]:
    """Map the given committed versions (all by default) to their directories in one listing."""
    number_glob = ",".join(f"{number:010d}" for number in numbers) or "*"
    file_system, pattern = resolve_hadoop_path(
        spark, f"{table}/v{{{number_glob}}}-*/_SUCCESS"
    )
    markers = file_system.globStatus(pattern) or []
    folders = sorted(marker.getPath().getParent().toString() for marker in markers)
    return {Version(folder).number: folder for folder in folders}


def get_current_version(spark: SparkSession, table: str) -> Version | None:
    """Return the latest committed version, if any, without inspecting older versions."""
    file_system, pattern = resolve_hadoop_path(spark, f"{table}/v[0-9]*-*")
    statuses = file_system.globStatus(pattern) or []
    for i in reversed(range(len(statuses))):
        folder = statuses[i].getPath().toString()
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return Version(folder, _read_version_metadata(spark, folder))
    return None


def _read_version_metadata(spark: SparkSession, folder: str) -> dict:
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{_METADATA_FILE}")
    if not file_system.exists(path):
        return {}
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def current_folder(spark: SparkSession, table: str) -> str | None:
    """Return the current version's directory, if any. See also :attr:`Version.parts`."""
    version = get_current_version(spark, table)
    return version and version.folder


def next_version_number(spark: SparkSession, table: str) -> int:
    """Return the next version number, or 0 for an unpublished table."""
    version = get_current_version(spark, table)
    return version.number + 1 if version else 0


def new_version(table: str, number: int) -> Version:
    """Return a version with a unique directory path, without writing anything."""
    return Version(f"{table}/v{number:010d}-{uuid.uuid4().hex}")


def write_files(
    df: DataFrame, folder: str, layout: Layout, whole: bool = False
) -> None:
    """Write to a new directory. Unless ``whole`` is set, it must be committed with :func:`seal`."""
    partition_columns = [layout.folder_label] if layout.folder_column else []
    if partition_columns:
        df = df.withColumn(
            layout.folder_label, partition_folder_name(F.col(layout.folder_column))
        )
        df = df.hint("rebalance", *partition_columns) if layout.rebalance else df
    if layout.sorted_by:
        df = df.sortWithinPartitions(*partition_columns, *layout.sorted_by)
    writer = df.write.partitionBy(partition_columns).options(**layout.options)
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", whole)
    writer.format(layout.file_format).option(
        "timestampFormat", _JSON_TIMESTAMP_FORMAT
    ).save(folder)


def seal(spark: SparkSession, version: Version, **note: object) -> Version:
    """Commit a version by writing its metadata first and its ``_SUCCESS`` marker last."""
    file_system, marker = resolve_hadoop_path(spark, f"{version.folder}/_SUCCESS")
    if note:
        _, path = resolve_hadoop_path(spark, f"{version.folder}/{_METADATA_FILE}")
        with closing(file_system.create(path, False)) as stream:
            stream.write(json.dumps(note, indent=1).encode())
    file_system.createNewFile(marker)
    log.info("Published %s", version.folder)
    return Version(version.folder, note)


def write_version(
    df: DataFrame, table: str, number: int, layout: Layout = PARQUET
) -> str:
    """Write and commit ``df`` as the given table version and return its directory."""
    folder = new_version(table, number).folder
    write_files(df, folder, layout, whole=True)
    log.info("Published %s", folder)
    return folder


def extend(
    df: DataFrame,
    table: str,
    base: Version | None,
    layout: Layout = PARQUET,
    **note: object,
) -> Version:
    """Publish a version that appends ``df`` to ``base`` without rewriting existing files."""
    spark = df.sparkSession
    version = new_version(table, next_version_number(spark, table))
    write_files(df, version.folder, layout)
    return seal(
        spark, version, parts=[*(base.parts if base else []), version.name], **note
    )


def publish(df: DataFrame, table: str, layout: Layout = PARQUET) -> DataFrame:
    """Replace the table with ``df`` and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    folder = write_version(df, table, next_version_number(spark, table), layout)
    return spark.read.load(folder, layout.file_format, df.schema).select(*df.columns)


def read_published(
    spark: SparkSession,
    table: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the current version of a table."""
    version = get_current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"No whole version of {table} has been published.")
    return version.read(spark, schema, file_format)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def read_or_empty(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read the current version of a Parquet table, or return an empty DataFrame if unpublished."""
    version = get_current_version(spark, table)
    df = version.read(spark, schema) if version else empty_table(spark, schema)
    return df.select(*StructType.fromDDL(schema).names)


def run_concurrently(spark: SparkSession, *writes: Callable[[], T]) -> list[T]:
    """Run independent writes concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory for the job."""
    return str(output_dir) if output_dir else new_scratch_path(spark, job)


class Outputs:
    """A job's output directory, containing its published tables by name."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.folder = resolve_output_folder(spark, output_dir, job)

    def path(self, name: str) -> str:
        """Return the root path of the named table."""
        return f"{self.folder}/{name}"

    def current_folder(self, name: str) -> str | None:
        """Return the named table's current version directory, or ``None`` if unpublished."""
        return current_folder(self.spark, self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read the named Parquet table, or return an empty DataFrame if unpublished."""
        return read_or_empty(self.spark, self.path(name), schema)

    def publish(self, name: str, df: DataFrame, layout: Layout = PARQUET) -> DataFrame:
        """Replace the named table and return a DataFrame backed by the written files."""
        return publish(df, self.path(name), layout)

    def publish_all(
        self, **tables: DataFrame | tuple[DataFrame, Layout]
    ) -> dict[str, DataFrame]:
        """Replace independent tables concurrently, each given as ``df`` or ``(df, layout)``."""
        writes = [
            partial(
                self.publish, name, *(table if isinstance(table, tuple) else (table,))
            )
            for name, table in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def publish_model(self, name: str, model: MLWritable) -> None:
        """Replace a saved model. Load it from the table's :func:`current_folder`."""
        table = self.path(name)
        version = new_version(table, next_version_number(self.spark, table))
        model.save(version.folder)
        seal(self.spark, version)
