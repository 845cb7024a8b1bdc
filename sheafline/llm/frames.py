"""Adding results to documents, whatever other columns these have and without moving their texts."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sheafline.llm.memory import limit_arrow_batch_size, released_memory
from sheafline.llm.words import slice_by_bytes
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import skew_join


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``NAME.parquet`` in the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """The text of a document, empty where it is null."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """:func:`whole_text` with U+FFFD in place of bytes that are no UTF-8."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """What tells documents apart even where ids are null or repeated: id and hash of the text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("hash"),
    )


def make_text_udf(
    compute: Callable[..., pa.Array | list], result_type: str
) -> Callable[..., Column]:
    """A column function whose first argument is a text, run on Arrow arrays of bounded size."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with released_memory():
            for batch in batches:
                arguments = batch.flatten()
                for rows in slice_by_bytes(arguments[0]):
                    result = compute(*(argument[rows] for argument in arguments))
                    yield pa.array(result, arrow_type)

    run.__name__ = compute.__name__
    function = F.arrow_udf(run, spark_type)
    return lambda *columns: function(F.struct(*columns))


def expand_struct(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any columns that have their names."""
    fields = F.inline_outer(F.array(result))
    taken = {name.lower() for name in docs.select(fields).columns}
    kept = [name for name in docs.columns if name.lower() not in taken]
    return docs.select(
        *(F.col("`{}`".format(name.replace("`", "``"))) for name in kept), fields
    )


def wrap_rows_with_key(docs: DataFrame, key: Column) -> DataFrame:
    """Each whole row as one struct ``row``, so that no name clashes, beside its ``key``."""
    return docs.select(F.struct("*").alias("row"), key.alias("key"))


def join_sparse(rows: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join large rows by ``key`` to a saved table that has an entry for only some of them.

    ``how`` is ``inner``, ``left`` or ``left_anti``. Rows without an entry are mostly not shuffled.
    """
    sieve = BloomFilter(findings.select("key"))
    joined = skew_join(sieve.suspects(rows, F.col("key")), findings, ["key"], how)
    if how == "inner":
        return joined
    return joined.unionByName(
        sieve.others(rows, F.col("key")), allowMissingColumns=True
    )
