"""Harvest progress tracking based on fetched responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions.progress import COMPLETE
from sheafline.functions.text import is_blank, null_to_zero
from sheafline.operators import bodies, envelopes, progress
from sheafline.operators.requests import as_requests, with_run_settings
from sheafline.operators.sieve import BloomFilter
from sheafline.operators.skew import with_prefix_aggregates, skew_join, total
from sheafline.protocol import CHAIN_KEY, LIST_RECORDS, LIST_SETS, PAGE_KEY
from sheafline.sources.scratch import materialize

# Sentinel page number or response id that sorts before all real values.
_MIN_LONG = -(2**63)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each distinct response into a compact row: its status and page summary or listed sets.

    The body is retained only if its status is not ok, so downstream steps need not carry bodies.
    """
    summary = {
        **bodies.page_summary_columns(),
        "listed_sets": F.array_compact(bodies.listed_set_specs()),
    }
    parsed = bodies.parse_bodies(
        responses, bodies.SET_LIST_SCHEMA, bodies.RECORD_COUNT_SCHEMA
    )
    return (
        bodies.clear_decoded_bodies(parsed)
        .withColumns(summary)
        .select(
            "response_id",
            "verb",
            *PAGE_KEY,
            "page_status",
            "error_code",
            *summary,
            "body",
        )
        .distinct()
    )


def _track_response_progress(pages: DataFrame, *, repaired: bool = False) -> DataFrame:
    set_pages = pages.where(~is_blank("set_spec"))
    return progress.apply_progress_rule(
        set_pages, progress.response_ordering(set_pages), repaired=repaired
    )


def set_states(decoded: DataFrame, *, repaired: bool = False) -> DataFrame:
    """Return the state of each set that a run has listed or requested."""
    listed_sets = bodies.filter_by_verb(decoded, LIST_SETS).select(
        "harvest_id", F.explode("listed_sets").alias("set_spec")
    )
    page_progress = _track_response_progress(
        bodies.filter_by_verb(decoded, LIST_RECORDS), repaired=repaired
    )
    return progress.with_pending_chains(
        progress.chain_states(page_progress), listed_sets
    )


def derive_done_flags(states: DataFrame) -> DataFrame:
    """Return each set's ``done`` flag, which is true once its chain is complete."""
    return states.select(*CHAIN_KEY, (F.col("state") == COMPLETE).alias("done"))


def with_run_finished(states: DataFrame) -> DataFrame:
    """Add ``run_finished``: whether every set of the row's run is complete."""
    run_flags = (
        derive_done_flags(states)
        .groupBy("harvest_id")
        .agg(F.bool_and("done").alias("run_finished"))
    )
    return skew_join(states, run_flags, ["harvest_id"])


def _get_request_states(page_progress: DataFrame) -> DataFrame:
    """Return the token and counters of each page's request, up to the end of its chain."""
    return progress.truncate_at_chain_end(page_progress).select(
        "response_id",
        *PAGE_KEY,
        "resume_before.*",
        F.col("seen_before").alias("current_size"),
        F.col("expected_before").alias("complete_size"),
    )


def build_answered_requests(
    responses: DataFrame, pages: DataFrame, runs: DataFrame, *, repaired: bool = False
) -> DataFrame:
    """Return the request row and response ``body`` of each record page up to the end of its chain.

    ``pages`` holds the summaries of ``responses``, and both must be deduplicated. Progress is
    computed from the summaries alone, and the bodies are joined last. Unknown runs are dropped.
    """
    request_states = _get_request_states(
        _track_response_progress(pages, repaired=repaired)
    )
    settings = runs.select("harvest_id", "base_url", "from_date", "until_date")
    response_bodies = bodies.filter_by_verb(responses, LIST_RECORDS).select(
        "response_id", "metadata_prefix", "body"
    )
    # Use the small rows as the hash join's build side so the bodies are never sorted or broadcast.
    requests = skew_join(request_states, settings, ["harvest_id"]).hint("shuffle_hash")
    return as_requests(requests.join(response_bodies, "response_id"), LIST_RECORDS)


def reconstruct_requests(
    target_pages: DataFrame, page_log: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Rebuild the request row for each of ``target_pages`` from the state of the preceding pages.

    A chain's pages come from ``page_log``, falling back to ``responses`` if none were logged.
    Pages of unknown runs and pages after the end of their chain are dropped.
    """
    bloom_filter = BloomFilter(target_pages.select(F.struct(*CHAIN_KEY)))
    chain_key = F.struct(*CHAIN_KEY)
    logged = progress.deduplicate_pages(
        bloom_filter.suspects(page_log, chain_key), *progress.RULE_INPUT_COLUMNS
    )
    fetched = bodies.summarize_pages(
        bloom_filter.suspects(responses, chain_key).where(~is_blank("set_spec"))
    )
    fetched = skew_join(
        fetched.distinct(), logged.select(*CHAIN_KEY).distinct(), CHAIN_KEY, "left_anti"
    )

    # Target pages are placeholders with no size, so they do not affect the running state.
    pages = target_pages.select(*PAGE_KEY, F.lit(_MIN_LONG).alias("response_id"))
    for actual_pages in (logged.withColumn("response_id", F.lit(0)), fetched):
        pages = pages.unionByName(actual_pages, allowMissingColumns=True)
    pages = materialize(pages, "chain-pages")
    page_progress = progress.apply_progress_rule(
        pages, progress.response_ordering(pages)
    )
    request_states = (
        _get_request_states(page_progress)
        .where(F.col("response_id") == _MIN_LONG)
        .drop("response_id")
    )
    return as_requests(with_run_settings(request_states, runs), LIST_RECORDS)


def derive_flags_from_outcomes(
    chains: DataFrame, page_outcomes: DataFrame
) -> DataFrame:
    """Return each chain's ``done`` flag, which is true if any page's outcome completed it."""
    completed = page_outcomes.where(F.col("outcome") == COMPLETE).select(
        *CHAIN_KEY, F.lit(True)
    )
    flags = chains.select(*CHAIN_KEY, F.lit(False).alias("done")).union(completed)
    return flags.groupBy(*CHAIN_KEY).agg(F.bool_or("done").alias("done"))


def build_request_history(
    work_items: DataFrame, responses: DataFrame, ended_chains: DataFrame
) -> DataFrame:
    """Number the fetcher's work items within each chain, ordered by the pages that triggered them.

    An item's ``message_id`` is the response id of the triggering page, or null for a first request.
    The last request of each chain that is not in ``ended_chains`` is flagged as ``waiting``.
    """
    reason = F.coalesce(F.get_json_object("payload", "$.reason"), F.lit("first"))
    requests = envelopes.unpack(work_items.drop("request_type")).select(
        *CHAIN_KEY,
        reason.alias("reason"),
        F.col("message_id").alias("response_id"),
        "token",
        *envelopes.envelope_size_columns(),
        "url",
    )
    sequenced = skew_join(
        requests, responses.select("response_id", "page_seq"), ["response_id"], "left"
    )
    sequenced = materialize(
        sequenced.fillna(_MIN_LONG, ["page_seq", "response_id"]), "placed-requests"
    )
    numbered = with_prefix_aggregates(
        sequenced, progress.response_ordering(sequenced), request_no=total(F.lit(1))
    )

    open_chain_counts = (
        sequenced.groupBy(*CHAIN_KEY)
        .count()
        .join(ended_chains, list(CHAIN_KEY), "left_anti")
    )
    request_no = null_to_zero("request_no")
    return skew_join(numbered, open_chain_counts, CHAIN_KEY, "left").select(
        *CHAIN_KEY,
        request_no.alias("request_no"),
        "reason",
        F.when(request_no > 0, F.col("response_id")).alias("response_id"),
        "token",
        "current_size",
        "complete_size",
        "url",
        F.col("count").eqNullSafe(request_no + 1).alias("waiting"),
    )
