"""The landing directory: one file per response body, with the request encoded in the path.

    harvest_id=7/verb=ListRecords/metadata_prefix=eprintRaw/set_spec=a%3Ab/PAGE_SEQ-RESPONSE_ID.xml

Partition values are form-encoded. Values too long for a directory name continue in subdirectories
prefixed with ``~``. From response ID 100,000 on, files are grouped into one subdirectory per
100,000 IDs, so that no directory is too large for a single task to list.

Object stores have no directory modification times (mtimes). After landing files there, writers must
write a ``_STAMP`` marker file with new, unique content to each affected directory and all of its
ancestors. A directory without a marker is listed every time.

Executors list, read and write files through PyArrow file systems. Spark's built-in file sources are
unsuitable: they skip empty files, although an empty body is still a response, and they collect all
file names in one process. The task functions are closures so that they are serialized by value and
executors do not need to import this package.
"""

import hashlib
import time
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.functions.text import empty_to_null, null_to_empty
from sheafline.session import get_qualified_uri, get_shuffle_partitions

_STRING_PARTITION_COLUMNS = ("verb", "metadata_prefix", "set_spec")
_IDS_PER_FOLDER = 100_000
_FILE_NAME_PATTERN = r"/(-?[0-9]+)-(-?[0-9]+)\.xml\z"
_BATCH_BYTES = 32 * 2**20

# File systems that update a directory's mtime whenever an entry is added to it.
_DIR_MTIME_SCHEMES = ("file:", "hdfs:", "viewfs:")

_STAMP = "_STAMP"

# Worst-case mtime resolution in nanoseconds, with and without sub-second precision.
_FINE_TICK, _COARSE_TICK = 50 * 10**6, 2 * 10**9

# Listing schema. Files have a name, and directories have a null name. For a listed directory,
# ``modified`` may hold its mtime or a hash of its marker file.
ENTRY_FIELDS = "folder string, name string, modified bigint, is_listed boolean"

Batches = Iterator[pa.RecordBatch]


def write_landing_files(responses: DataFrame, landing_dir: str) -> None:
    """Write each response body to its own UTF-8 file. A null body produces an empty file.

    Files are written under a temporary name and renamed once complete, so tasks can safely fail or
    run twice, and duplicate responses produce a single file. On object stores, directory markers
    are updated after all files have been written.
    """
    uri = _resolve_arrow_uri(responses.sparkSession, landing_dir)

    def write_partition(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(uri)
        temp_suffix = f".{uuid.uuid4().hex}.part"
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                file_system.create_dir(parent)
            for path, content in zip(paths, batch["content"], strict=True):
                with file_system.open_output_stream(path + temp_suffix) as file:
                    file.write(content.as_buffer())
                file_system.move(path + temp_suffix, path)
            yield batch.select(["path"])

    files = responses.select(
        _landing_path().alias("path"),
        null_to_empty("body").cast("binary").alias("content"),
    )
    written = files.mapInArrow(write_partition, "path string")
    result = (
        written
        if uri.startswith(_DIR_MTIME_SCHEMES)
        else _touch_folders(_get_ancestor_folders(written), uri)
    )
    result.write.format("noop").mode("append").save()


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per landed file, with request fields from its path and its content as ``body``.

    A missing landing directory is treated as empty. For incremental reads, see
    :mod:`sheafline.sources.arrivals`.
    """
    return read_entries(list_entries(spark, landing_dir), landing_dir)


def list_entries(
    spark: SparkSession, landing_dir: str, checkpoint: DataFrame | None = None
) -> DataFrame:
    """Recursively list a landing directory, using the :data:`ENTRY_FIELDS` schema.

    ``checkpoint`` holds the ``modified`` value of each previously listed ``folder``. Unchanged
    directories and their files are skipped, at the cost of one mtime or marker lookup each.
    """
    uri = _resolve_arrow_uri(spark, landing_dir)
    root = spark.range(1, numPartitions=1).selectExpr(
        "'' AS folder", "bigint(NULL) AS modified"
    )
    unlisted_exprs = (
        "folder",
        "string(NULL) AS name",
        "modified",
        "false AS is_listed",
    )
    entries = _list_recursively(
        (root if checkpoint is None else checkpoint).selectExpr(*unlisted_exprs), uri, 1
    )
    if checkpoint is not None:
        known_dirs = checkpoint.select(F.col("folder").alias("known"))
        is_known_subdir = (F.col("folder") == F.col("known")) & ~F.col("is_listed")
        entries = entries.join(known_dirs, is_known_subdir, "left_anti")
    set_entries = _list_recursively(entries, uri, levels=len(_STRING_PARTITION_COLUMNS))
    return _list_recursively(_list_recursively(set_entries, uri, levels=1), uri)


def read_entries(entries: DataFrame, landing_dir: str) -> DataFrame:
    """Read responses from the files in a :func:`list_entries` result."""

    def parse_partition_value(name: str) -> Column:
        value = F.regexp_extract(F.replace("path", F.lit("/~")), f"/{name}=([^/]*)/", 1)
        return empty_to_null(F.try_url_decode(value))

    paths = entries.select(F.concat("folder", F.lit("/"), "name").alias("path"))
    files = paths.where(F.col("path").rlike(_FILE_NAME_PATTERN))
    return _read_files(
        files, _resolve_arrow_uri(entries.sparkSession, landing_dir)
    ).select(
        F.regexp_extract("path", _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("response_id"),
        parse_partition_value("harvest_id").try_cast("bigint").alias("harvest_id"),
        *(
            parse_partition_value(name).alias(name)
            for name in _STRING_PARTITION_COLUMNS
        ),
        F.regexp_extract("path", _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("page_seq"),
        F.col("content").cast("string").alias("body"),
    )


def _resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Qualify a path for PyArrow so that a bare path never defaults to an executor's local disk."""
    return get_qualified_uri(spark, path).replace("s3a://", "s3://", 1)


def _landing_path() -> Column:
    def build_partition_dir(name: str) -> Column:
        value = F.regexp_replace(
            F.url_encode(null_to_empty(name)), "(.{200})(?=.)", "$1/~"
        )
        return F.concat(F.lit(f"{name}="), value)

    first_id = F.col("response_id") - F.col("response_id") % _IDS_PER_FOLDER
    return F.concat_ws(
        "/",
        F.format_string("harvest_id=%d", "harvest_id"),
        *map(build_partition_dir, _STRING_PARTITION_COLUMNS),
        F.when(first_id != 0, F.format_string("from_id=%d", first_id)),
        F.format_string("%d-%d.xml", "page_seq", "response_id"),
    )


def _get_ancestor_folders(files: DataFrame) -> DataFrame:
    """Return the distinct ancestors of all paths as ``folder``. All but the root end in a slash."""
    segments = F.regexp_extract_all("path", F.lit("[^/]*/"), 0)
    depths = F.sequence(F.lit(0), F.size(segments))
    ancestors = F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "")
    )
    return files.select(F.explode(ancestors).alias("folder")).distinct()


def _touch_folders(folders: DataFrame, uri: str) -> DataFrame:
    """Return the directories, writing a new marker file to each when the result is evaluated."""

    def write_markers(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                with file_system.open_output_stream(f"{root}/{folder}{_STAMP}") as file:
                    file.write(uuid.uuid4().hex.encode())
            yield batch

    return _repartition_by_key(folders, "folder").mapInArrow(
        write_markers, "folder string"
    )


def _repartition_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key_columns)


def _list_recursively(
    entries: DataFrame, uri: str, levels: int | None = None
) -> DataFrame:
    """List each unlisted directory that has changed, up to ``levels`` deep (unlimited if None)."""

    def list_folders(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(uri)

        def get_stable_mtime(folder: str) -> int | None:
            """Return the mtime, or None if it is missing or too recent to detect later changes."""
            now = time.time_ns()
            mtime = file_system.get_file_info(root + folder).mtime_ns
            if not mtime:
                return None
            resolution = _FINE_TICK if mtime % 10**9 else _COARSE_TICK
            return mtime if now - mtime > resolution else None

        def get_marker_hash(folder: str) -> int | None:
            """Return a hash of the directory's marker file, or None if it is missing or empty."""
            try:
                with file_system.open_input_stream(f"{root}{folder}/{_STAMP}") as file:
                    content = file.read()
            except FileNotFoundError:
                return None
            digest = hashlib.sha256(content).digest()[:8]
            return int.from_bytes(digest, "big", signed=True) if content else None

        def walk(
            folder: str, depth: int, previous_modified: int | None = None
        ) -> Iterator[tuple]:
            # Read the mtime or marker first so that a file landing mid-listing is seen next time.
            modified = (
                get_stable_mtime(folder) if has_dir_mtime else get_marker_hash(folder)
            )
            if modified is not None and modified == previous_modified:
                return
            yield folder, None, modified, True
            selector = fs.FileSelector(root + folder, allow_not_found=True)
            for child in file_system.get_file_info(selector):
                if child.base_name == _STAMP:
                    continue
                if child.is_file:
                    yield folder, child.base_name, None, True
                elif depth == levels:
                    yield f"{folder}/{child.base_name}", None, None, False
                else:
                    yield from walk(f"{folder}/{child.base_name}", depth + 1)

        for batch in batches:
            yield batch.filter(batch["is_listed"]).cast(schema)
            pending = batch.filter(pc.invert(batch["is_listed"])).to_pylist()
            listed = (
                entry
                for row in pending
                for entry in walk(row["folder"], 1, row["modified"])
            )
            while chunk := list(islice(listed, 10_000)):
                yield pa.record_batch(list(zip(*chunk, strict=True)), schema)

    has_dir_mtime = uri.startswith(_DIR_MTIME_SCHEMES)
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_FIELDS))
    return _repartition_by_key(entries, "folder", "name").mapInArrow(
        list_folders, ENTRY_FIELDS
    )


def _read_files(files: DataFrame, uri: str) -> DataFrame:
    """Read the ``content`` of each ``path``, emitting Arrow batches of bounded size."""

    def read_partition(batches: Batches) -> Batches:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes, start = [], 0, 0
            for end, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_stream(root + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                    yield pa.record_batch(
                        {"path": batch["path"][start:end], "content": contents}
                    )
                    contents, buffered_bytes, start = [], 0, end

    return _repartition_by_key(files, "path").mapInArrow(
        read_partition, "path string, content binary"
    )
