"""SHA-256 digests of results that are too large to concatenate into a single string."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.llm.memory import limit_arrow_batch_size


def sha256_of_ints(array_col: Column | str) -> Column:
    """Return the hex SHA-256 of an integer array encoded as little-endian 32-bit words."""

    @F.arrow_udf("string")
    def hash_arrays(arrays: pa.Array) -> pa.Array:
        encoded = (row.values.to_numpy().astype("<u4") for row in arrays)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in encoded], pa.string()
        )

    return hash_arrays(array_col)


def sha256_of_lines(lines_df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Compute the hex ``sha256`` of each key's ordered, newline-joined ``line`` values.

    Partial SHA-256 digests cannot be merged, so a single task streams all lines of a key, holding
    only one batch in memory at a time.
    """
    schema = (
        StructType()
        .add(key_col, lines_df.schema[key_col].dataType)
        .add("sha256", "string")
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_group(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[1])
        for _, line in rows:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        groups = groupby(rows, itemgetter(0))
        digests = ({key_col: key, "sha256": hash_group(group)} for key, group in groups)
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    limit_arrow_batch_size(lines_df.sparkSession)
    sorted_df = lines_df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return sorted_df.select(key_col, F.col("line").cast("binary")).mapInArrow(
        hash_partition, schema
    )
