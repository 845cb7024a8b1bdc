"""Shared helper for publishing fetched pages to the parser."""

from pyspark.sql import DataFrame

from sheafline.operators import bodies, envelopes, harvest
from sheafline.operators.skew import skew_join
from sheafline.protocol import CHAIN_KEY
from sheafline.sources.published import JSON_LINES_BY_SET, publish
from sheafline.sources.scratch import materialize


def publish_response_envelopes(
    responses: DataFrame,
    runs: DataFrame,
    table_path: str,
    *,
    repaired: bool = False,
    chains: DataFrame | None = None,
) -> DataFrame:
    """Publish one envelope per record page and return the envelopes as read back.

    If ``chains`` is given, only their pages are published. ``responses`` must be deduplicated.
    """
    pages = materialize(bodies.summarize_pages(responses), "page-summaries")
    if chains is not None:
        pages = skew_join(pages, chains, CHAIN_KEY, "left_semi")
    answered = harvest.build_answered_requests(
        responses, pages, runs, repaired=repaired
    )
    return publish(
        envelopes.to_envelopes(answered, "response_id", *CHAIN_KEY),
        table_path,
        JSON_LINES_BY_SET,
    )
