"""Readers for queues stored as JSON Lines files.

A *dump* has one message per line, with the envelope serialized in the ``payload`` string. An
*envelope file* has one envelope per line and is the format that jobs send to workers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.sources.published import current_folder, read_published
from sheafline.sources.schemas import MESSAGE_FIELDS


def read_queue_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read messages from a queue dump. Malformed lines produce rows of nulls."""
    return spark.read.schema(MESSAGE_FIELDS).option("mode", "PERMISSIVE").json(path)


def read_envelope_files(spark: SparkSession, path: str, *id_keys: str) -> DataFrame:
    """Read each envelope as ``payload`` and extract its top-level ``id_keys`` as bigint columns."""
    lines = spark.read.text(path).select(F.col("value").alias("payload"))
    if not id_keys:
        return lines
    parsed = F.from_json("payload", ", ".join(f"{key} string" for key in id_keys))
    return lines.select(
        *(parsed[key].try_cast("bigint").alias(key) for key in id_keys), "payload"
    )


def read_envelope_queue(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes from a published table or a plain directory as queue messages.

    ``message_id`` comes from the message, response or user request that the envelope references.
    The first request for a set references none of these, so its ID is null.
    """
    id_keys = ("message_id", "response_id", "spec_id")
    data_dir = current_folder(spark, path) or path
    return read_envelope_files(spark, data_dir, "harvest_id", *id_keys).select(
        F.coalesce(*id_keys).alias("message_id"),
        "harvest_id",
        F.lit(None).cast("timestamp").alias("queued_at"),
        "payload",
    )


def read_work_list(spark: SparkSession, table: str) -> DataFrame:
    """Read a published work list: URLs to fetch and the envelope to return with each response."""
    schema = "message_id bigint, harvest_id bigint, request_type string, url string, payload string"
    return read_published(spark, table, schema, "json")
