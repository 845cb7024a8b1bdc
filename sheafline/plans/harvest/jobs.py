"""Jobs that advance a harvest. Most write envelopes for the next worker to consume.

``repaired`` selects the progress rule that lets single-page and empty sets complete.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.operators import (
    bodies,
    envelopes,
    harvest,
    parser,
    progress,
    requests,
    status,
)
from sheafline.operators.page_order import compute_page_depths
from sheafline.plans.handover import publish_response_envelopes
from sheafline.plans.inputs import read_chain_states, read_queue
from sheafline.protocol import CHAIN_KEY
from sheafline.sources.published import JSON_LINES, Outputs
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_distinct, read_table

_SELECTION_COLUMNS = ("metadata_prefix", "from_date", "until_date")


def bootstrap_harvest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize each run: register every listed set as not done and enqueue its first request.

    Writes ``set_status`` and ``requests``.
    """
    listed_chains = bodies.extract_listed_chains(read_table(spark, sf_dir, "responses"))
    seeds = requests.build_seed_requests(
        listed_chains, read_table(spark, sf_dir, "harvest_runs")
    )
    seeds = materialize(seeds.withColumn("done", F.lit(False)), "seeds")
    Outputs(spark, output_dir, "bootstrap-harvest").publish_all(
        set_status=seeds.select(*CHAIN_KEY, "done"),
        requests=(envelopes.to_envelopes(seeds, "harvest_id"), JSON_LINES),
    )
    return seeds.select(
        *CHAIN_KEY,
        "base_url",
        "request_type",
        "verb",
        *_SELECTION_COLUMNS,
        *envelopes.envelope_size_columns(),
        "done",
    )


def harvest_run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    repaired: bool = False,
) -> DataFrame:
    """Compare each set's record count per run with its advertised size and request what is missing.

    Bodies are read and parsed once. Writes ``set_status``, the next ``requests``, ``quarantine``
    for failed bodies, and ``drift`` for sets whose size has changed.
    """
    decoded = harvest.decode_responses(read_table(spark, sf_dir, "responses"))
    decoded = materialize(decoded, "decoded-responses")
    states = materialize(harvest.set_states(decoded, repaired=repaired), "set-states")
    pending_requests = requests.build_next_requests(
        states, read_table(spark, sf_dir, "harvest_runs"), how="left"
    )
    Outputs(spark, output_dir, "harvest-run").publish_all(
        set_status=harvest.derive_done_flags(states),
        requests=(envelopes.to_envelopes(pending_requests, "harvest_id"), JSON_LINES),
        quarantine=bodies.get_failed_bodies(decoded),
        drift=progress.get_drifted_chains(states),
    )
    return harvest.with_run_finished(states).select(
        *CHAIN_KEY, "state", "seen", "expected", "token", "run_finished"
    )


def enqueue_responses(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    repaired: bool = False,
) -> DataFrame:
    """Wrap each fetched record page and its request state in an envelope for the parser.

    Writes ``envelopes``, partitioned by set, and returns them as read back.
    """
    table_path = Outputs(spark, output_dir, "enqueue-responses").path("envelopes")
    responses = read_distinct(spark, sf_dir, "responses")
    runs = read_table(spark, sf_dir, "harvest_runs")
    queued = publish_response_envelopes(responses, runs, table_path, repaired=repaired)
    return (
        envelopes.parse_referrers(queued, F.col("referrer"))
        .withColumns(envelopes.typed_referrer_columns())
        .select(
            F.col("response_id").cast("bigint"),
            F.col("harvest_id").cast("bigint"),
            "set_spec",
            "token",
            *envelopes.envelope_size_columns(),
            F.to_json(F.struct("referrer", "response")).alias("payload"),
        )
    )


def parse_and_advance(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    repaired: bool = False,
    envelope_dir: str | None = None,
) -> DataFrame:
    """Classify each queued response, then mark its set done or enqueue its next request.

    Upserts ``set_status`` in the output directory, and writes ``requests``, ``drift`` and
    ``quarantine`` for unparseable messages. If given, ``envelope_dir`` (e.g. the table written by
    ``enqueue_responses``) is read instead of the parser queue.
    """
    messages = read_queue(spark, sf_dir, "parser_queue", envelope_dir)
    classified = parser.judge_messages(messages, repaired=repaired)
    classified = materialize(classified.distinct(), "judged-messages")
    outputs = Outputs(spark, output_dir, "parse-and-advance")
    existing_flags = outputs.read_or_empty("set_status", status.FLAG_FIELDS)
    outputs.publish_all(
        set_status=status.merge_flags(existing_flags, parser.flag_updates(classified)),
        requests=(parser.follow_up_envelopes(classified), JSON_LINES),
        quarantine=parser.unreadable_messages(classified),
        drift=parser.drifted_messages(classified),
    )
    is_readable = F.col("outcome") != requests.UNREADABLE
    return classified.select(
        "message_id",
        "harvest_id",
        "outcome",
        "set_spec",
        "n_items",
        F.col("current_size").alias("seen"),
        F.when(is_readable, envelopes.encode_expected_size("complete_size")).alias(
            "expected"
        ),
        "token",
    )


def advance_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each queued record page with its state before and after one progress rule step."""
    return parser.trace_steps(read_table(spark, sf_dir, "parser_queue"))


def resume_harvest(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    repaired: bool = False,
) -> DataFrame:
    """Resume stopped runs: rebuild each chain from the page log and enqueue its next request.

    Writes ``requests`` and ``drift``.
    """
    states = materialize(
        read_chain_states(spark, sf_dir, repaired=repaired), "chain-states"
    )
    pending_requests = requests.build_next_requests(
        states, read_table(spark, sf_dir, "harvest_runs")
    )
    Outputs(spark, output_dir, "resume-harvest").publish_all(
        requests=(envelopes.to_envelopes(pending_requests, "harvest_id"), JSON_LINES),
        drift=progress.get_drifted_chains(states),
    )
    return pending_requests.select(
        *CHAIN_KEY,
        "reason",
        "base_url",
        *_SELECTION_COLUMNS,
        "token",
        *envelopes.envelope_size_columns(),
    )


def rebuild_page_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct each queued response's position in its chain by following resumption tokens."""
    return compute_page_depths(read_table(spark, sf_dir, "parser_queue"))
