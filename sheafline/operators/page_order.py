"""Reconstruct the order of pages that have no page number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.operators.bodies import filter_by_verb
from sheafline.operators.graphs import compute_depths
from sheafline.operators.parser import decode_messages
from sheafline.operators.skew import skew_join
from sheafline.protocol import CHAIN_KEY, LIST_RECORDS
from sheafline.sources.scratch import materialize


def compute_page_depths(messages: DataFrame) -> DataFrame:
    """Compute the number of resumption token hops from a first page to each queued record page.

    Each message is an edge from its request token to the next token in its response. ``page_depth``
    is null if the page is unreachable from a first page.
    """
    pages = filter_by_verb(decode_messages(messages), LIST_RECORDS).where(
        F.col("set_spec").isNotNull()
    )
    pages = pages.select("message_id", *CHAIN_KEY, "token", "next_token").distinct()
    pages = materialize(pages, "queued-pages")

    edges = pages.where(F.col("next_token").isNotNull()).select(
        *CHAIN_KEY, F.col("token").alias("via"), F.col("next_token").alias("node")
    )
    depths = compute_depths(edges, list(CHAIN_KEY)).withColumnRenamed("node", "token")
    depth = F.when(F.col("token").isNull(), 0).otherwise(F.col("depth"))
    return skew_join(pages, depths, [*CHAIN_KEY, "token"], "left").select(
        "message_id", *CHAIN_KEY, depth.alias("page_depth")
    )
