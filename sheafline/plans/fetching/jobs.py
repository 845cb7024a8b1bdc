"""Jobs that prepare requests for the fetch worker and analyze its fetch attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.functions.urls import build_request_url
from sheafline.operators import attempts, envelopes, harvest, requests
from sheafline.plans.inputs import (
    read_chain_states,
    read_flags,
    read_queue,
    read_registered_chains,
)
from sheafline.protocol import CHAIN_KEY, PAGE_KEY
from sheafline.sources.published import JSON_LINES, Outputs
from sheafline.sources.queues import read_envelope_files, read_envelope_queue
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_distinct, read_table


def with_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand user request specs into full requests and flag those with an unknown parameter."""
    return requests.with_params(read_table(spark, sf_dir, "request_specs")).drop(
        "overrides"
    )


def request_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the URL for each valid user request."""
    valid_requests = with_params(spark, sf_dir).where("valid")
    return valid_requests.select(
        "spec_id", "request_type", build_request_url().alias("url")
    )


def write_requests(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid user requests as envelopes and return them as read back from the files.

    Writes ``requests``, and ``quarantine`` for specs with an unknown parameter.
    """
    specs = read_table(spark, sf_dir, "request_specs")
    resolved = requests.with_params(specs)
    outputs = Outputs(spark, output_dir, "write-requests")
    outputs.publish_all(
        requests=(
            envelopes.to_envelopes(resolved.where("valid"), "spec_id"),
            JSON_LINES,
        ),
        quarantine=resolved.where(~F.col("valid")).select(*specs.columns, "bad_pos"),
    )
    raw_envelopes = read_envelope_files(
        spark, outputs.current_folder("requests"), "spec_id"
    )
    referrer_columns = (
        column.alias(name) for name, column in envelopes.raw_referrer_columns().items()
    )
    parsed = envelopes.parse_payloads(raw_envelopes).select(
        "spec_id", *referrer_columns, "payload"
    )
    return parsed.drop("token_cursor", "token_size")


def seed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first-page URL of every registered set, for a full re-harvest."""
    runs = read_table(spark, sf_dir, "harvest_runs")
    seeds = requests.build_seed_requests(read_registered_chains(spark, sf_dir), runs)
    return seeds.select(*CHAIN_KEY, "request_type", build_request_url().alias("url"))


def next_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the next URL of each chain that is unfinished under the repaired progress rule.

    Unlike a plain restart, this does not repeatedly request single-page and empty sets.
    """
    states = read_chain_states(spark, sf_dir, repaired=True)
    pending_requests = requests.build_next_requests(
        states, read_table(spark, sf_dir, "harvest_runs")
    )
    return pending_requests.select(
        *CHAIN_KEY,
        "reason",
        "token",
        "current_size",
        "complete_size",
        build_request_url().alias("url"),
    )


def dispatch_requests(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    envelope_dir: str | None = None,
) -> DataFrame:
    """Validate each queued request and build its URL.

    Writes ``work_list`` for the fetcher, and ``quarantine`` for messages that are not ready.
    If given, ``envelope_dir`` (e.g. another job's ``requests``) is read instead of the queue.
    """
    validated = requests.dispatch(
        read_queue(spark, sf_dir, "request_queue", envelope_dir)
    )
    validated = materialize(validated, "checked-requests")
    is_ready = F.col("status") == requests.READY
    Outputs(spark, output_dir, "dispatch-requests").publish_all(
        work_list=(validated.where(is_ready).drop("status"), JSON_LINES),
        quarantine=validated.where(~is_ready).drop("request_type", "url"),
    )
    return validated.drop("payload")


def prune_request_queue(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove unparseable, obsolete and duplicate requests from the queue.

    Writes the retained messages to ``request_queue`` and the unparseable ones to ``quarantine``.
    """
    queue = read_distinct(spark, sf_dir, "request_queue")
    page_log = read_table(spark, sf_dir, "page_log")
    classified = requests.classify_backlog(queue, read_flags(spark, sf_dir), page_log)
    classified = materialize(classified, "verdicts")

    def filter_by_verdict(verdict: str) -> DataFrame:
        matching = classified.where(F.col("verdict") == verdict)
        return queue.join(matching.select("message_id"), "message_id")

    Outputs(spark, output_dir, "prune-request-queue").publish_all(
        request_queue=filter_by_verdict(requests.KEEP),
        quarantine=filter_by_verdict(requests.UNREADABLE),
    )
    return classified


def resolve_attempts(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine each request's outcome from its logged attempts and whether to parse or requeue it.

    Writes ``requeue``, the requests whose last attempt ended in a transport error. The
    ``requeue_failed_requests`` job makes them fetchable again.
    """
    resolved = attempts.resolve_attempts(read_table(spark, sf_dir, "fetch_attempts"))
    resolved = materialize(resolved.drop("retries"), "resolved-requests")
    requeue_keys = resolved.where(F.col("next_step") == "requeue").select(*PAGE_KEY)
    Outputs(spark, output_dir, "resolve-attempts").publish("requeue", requeue_keys)
    return resolved


def requeue_failed_requests(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Requeue each request that ended in a transport error, preserving its token and counters.

    Writes the envelopes to ``requests`` and dispatches them to ``work_list``, which is returned.
    """
    resolved = attempts.resolve_attempts(read_table(spark, sf_dir, "fetch_attempts"))
    failed_keys = materialize(
        resolved.where(F.col("next_step") == "requeue").select(*PAGE_KEY), "failed"
    )
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("page_log", "responses", "harvest_runs")
    )
    retry_requests = harvest.reconstruct_requests(failed_keys, *tables)

    outputs = Outputs(spark, output_dir, "requeue-failed-requests")
    outputs.publish(
        "requests", envelopes.to_envelopes(retry_requests, *PAGE_KEY), JSON_LINES
    )
    dispatched = requests.dispatch(read_envelope_queue(spark, outputs.path("requests")))
    work_list = outputs.publish("work_list", dispatched.drop("status"), JSON_LINES)
    return envelopes.unpack(work_list.drop("request_type")).select(
        "harvest_id",
        F.get_json_object("payload", "$.set_spec").alias("set_spec"),
        F.get_json_object("payload", "$.page_seq").cast("bigint").alias("page_seq"),
        "token",
        *envelopes.envelope_size_columns(),
        "url",
    )


def fetch_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total and maximum fetch time of each chain, including retries and backoff."""
    resolved = attempts.resolve_attempts(read_table(spark, sf_dir, "fetch_attempts"))
    return attempts.compute_fetch_stats(resolved)


def pacing_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find attempts that violate the minimum request interval or the retry backoff."""
    return attempts.find_pacing_violations(read_table(spark, sf_dir, "fetch_attempts"))
