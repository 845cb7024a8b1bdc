"""Copy-on-write updates of a published table that rewrite only the affected files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.operators.skew import skew_join
from sheafline.session import resolve_hadoop_path
from sheafline.sources import published
from sheafline.sources.published import Layout, Version

# Files below this size are compacted whenever their partition changes, so they do not accumulate.
SMALL_FILE_BYTES = 8 * 2**20

# The value Spark uses in the directory name of the null partition.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Revision:
    """The next version of a table with current contents ``whole``, in which only ``keys`` change.

    ``rows`` holds the rows to rewrite, changed or not. Within the affected partitions, these come
    from small files and files that contain a key, so a large partition is only partly rewritten.
    The ``untouched`` rows stay in place: the new version references their partitions or files as
    its parts. The full table is rewritten if ``keys`` is ``None``, or if the table is not yet
    partitioned according to ``layout``.
    """

    def __init__(
        self, whole: DataFrame, table_path: str, layout: Layout, keys: DataFrame | None
    ):
        spark = whole.sparkSession
        self._table = table_path
        self._layout = layout
        self.rows = whole
        self.untouched = whole.where(F.lit(False))
        self._kept = []
        base_version = (
            None if keys is None else published.get_current_version(spark, table_path)
        )
        parts = _list_version_parts(spark, base_version, layout) if base_version else []
        if not parts:
            return

        affected_partitions = _get_partitions_for_keys(keys, layout)
        affected_df = base_version.read(
            spark,
            whole.schema,
            parts=[
                p for p in parts if _parse_partition_value(p) in affected_partitions
            ],
        )
        candidate_files = set(map(_uri_to_part, affected_df.inputFiles()))
        reused_files = (
            _find_large_files_without_keys(affected_df, keys)
            if candidate_files
            else set()
        )
        self._kept = [
            *(
                part
                for part in parts
                if _parse_partition_value(part) not in affected_partitions
            ),
            *reused_files,
        ]
        self.rows, self.untouched = (
            base_version.read(spark, whole.schema, parts=sorted(selected_parts)).select(
                *whole.columns
            )
            for selected_parts in (candidate_files - reused_files, self._kept)
        )

    def publish(self, df: DataFrame) -> DataFrame:
        """Atomically replace :attr:`rows` with ``df`` and return the written rows, read back.

        Apart from those rows, ``df`` may contain only the changed keys. Partitions that end up
        empty are dropped from the table.
        """
        if not self._kept:
            return published.publish(df, self._table, self._layout)
        spark = df.sparkSession
        version = published.new_version(
            self._table, published.next_version_number(spark, self._table)
        )
        published.write_files(df, version.folder, self._layout)
        new_parts = _list_version_parts(spark, version, self._layout)
        published.seal(spark, version, parts=sorted([*self._kept, *new_parts]))
        return version.read(spark, df.schema).select(*df.columns)


def _get_partitions_for_keys(keys: DataFrame, layout: Layout) -> set[str]:
    """Collect the keys' partition values. The result is no larger than a table scan's listing."""
    partition_value = F.coalesce(
        published.partition_folder_name(F.col(layout.folder_column)),
        F.lit(_HIVE_DEFAULT_PARTITION),
    )
    return {
        partition for (partition,) in keys.select(partition_value).distinct().collect()
    }


def _find_large_files_without_keys(scan_df: DataFrame, keys: DataFrame) -> set[str]:
    """Return the scan's large files that contain none of the keys, reading only key columns."""
    large_files_df = scan_df.where(F.col("_metadata.file_size") >= SMALL_FILE_BYTES)
    file_keys_df = large_files_df.select(
        *keys.columns, F.col("_metadata.file_path").alias("_file")
    )
    matched_files_df = (
        skew_join(file_keys_df, keys, keys.columns, "left_semi")
        .select("_file")
        .distinct()
    )
    unmatched_files_df = (
        file_keys_df.select("_file")
        .distinct()
        .join(matched_files_df, "_file", "left_anti")
    )
    return {_uri_to_part(uri) for (uri,) in unmatched_files_df.collect()}


def _list_version_parts(
    spark: SparkSession, version: Version, layout: Layout
) -> list[str]:
    """List a version's parts: ``VERSION/LABEL=VALUE`` partitions or single files within them."""
    if "parts" in version.note:
        return version.note["parts"]
    file_system, pattern = resolve_hadoop_path(
        spark, f"{version.folder}/{layout.folder_label}=*"
    )
    statuses = file_system.globStatus(pattern) or []
    return [f"{version.name}/{status.getPath().getName()}" for status in statuses]


def _uri_to_part(file_uri: str) -> str:
    return "/".join(map(unquote, file_uri.split("/")[-3:]))


def _parse_partition_value(part: str) -> str:
    return unquote(part.partition("=")[2].partition("/")[0])
