"""Build request rows from runs and chains, user specifications and queued messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheafline.functions import progress as rule
from sheafline.functions.text import empty_to_null, null_to_empty
from sheafline.functions.urls import build_request_url
from sheafline.operators import envelopes
from sheafline.operators.skew import skew_join
from sheafline.protocol import (
    CHAIN_KEY,
    DEFAULT_METHOD,
    DEFAULT_PARAMETERS,
    LIST_RECORDS,
    PARAMETER_COLUMNS,
    RAW_FORMAT,
)

READY = "ready"
KEEP = "keep"
UNREADABLE = "unreadable"


def normalize_run_settings(runs: DataFrame) -> DataFrame:
    """Fill in the default metadata format and convert empty date bounds to null."""
    return runs.withColumns(
        {
            "metadata_prefix": F.coalesce(
                empty_to_null("metadata_prefix"), F.lit(RAW_FORMAT)
            ),
            "from_date": empty_to_null("from_date"),
            "until_date": empty_to_null("until_date"),
        }
    )


def with_run_settings(df: DataFrame, runs: DataFrame, how: str = "inner") -> DataFrame:
    """Join each row to the normalized settings of its run."""
    return skew_join(df, normalize_run_settings(runs), ["harvest_id"], how)


def as_requests(df: DataFrame, verb: str) -> DataFrame:
    """Convert rows to requests with the given verb. Missing request columns are left unset."""
    constant_columns = {"verb": F.lit(verb), "request_type": F.lit(DEFAULT_METHOD)}
    return envelopes.with_request_columns(df.withColumns(constant_columns))


def build_seed_requests(chains: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the first request for each chain of a known run: no token, zero count, unknown size."""
    seeds = (
        chains.select(*CHAIN_KEY)
        .distinct()
        .withColumn("current_size", F.lit(0).cast("bigint"))
    )
    return as_requests(with_run_settings(seeds, runs), LIST_RECORDS)


def build_next_requests(
    states: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Build the next request for each unfinished chain, with its state as the ``reason``.

    The request uses the last accepted token, so a failed or short page is retried. With
    ``how="left"``, chains of unknown runs are kept, with no endpoint or settings.
    """
    unfinished = states.where(F.col("state").isin(*rule.NEEDS_REQUEST)).select(
        *CHAIN_KEY,
        F.col("state").alias("reason"),
        "token",
        "token_cursor",
        "token_size",
        "current_size",
        F.col("expected").alias("complete_size"),
    )
    return as_requests(with_run_settings(unfinished, runs, how), LIST_RECORDS)


def with_params(specs: DataFrame) -> DataFrame:
    """Resolve request specifications: start from the defaults and apply the overrides in order.

    An empty setting unsets a parameter. Resolution stops at the first unknown parameter name:
    ``valid`` is false, ``bad_pos`` is the index of that name, and only earlier overrides apply.
    """
    is_known = F.transform(
        "overrides", lambda o: null_to_empty(o["param"]).isin(*PARAMETER_COLUMNS)
    )
    bad_pos = F.nullif(F.array_position(is_known, False), F.lit(0)).cast("int") - 1
    applied_overrides = F.slice(
        "overrides", 1, F.coalesce("bad_pos", F.array_size("overrides"))
    )

    def resolve_parameter(name: str) -> Column:
        last_override = F.try_element_at(
            F.filter("applied", lambda o: o["param"] == name), F.lit(-1)
        )
        default = F.lit(DEFAULT_PARAMETERS.get(name))
        return F.when(last_override.isNull(), default).otherwise(
            empty_to_null(last_override["setting"])
        )

    return (
        specs.withColumn("bad_pos", bad_pos)
        .withColumn("applied", applied_overrides)
        .select(
            "spec_id",
            "base_url",
            F.coalesce(empty_to_null("request_type"), F.lit(DEFAULT_METHOD)).alias(
                "request_type"
            ),
            *(
                resolve_parameter(name).alias(column)
                for name, column in PARAMETER_COLUMNS.items()
            ),
            F.col("bad_pos").isNull().alias("valid"),
            "bad_pos",
            "overrides",
        )
    )


def dispatch(messages: DataFrame) -> DataFrame:
    """Validate each queued request and build its URL, keeping the original ``payload``."""
    status = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.col("stray_keys"), "unknown_parameter")
        .otherwise(READY)
    )
    is_ready = F.col("status") == READY
    return (
        envelopes.unpack(messages)
        .withColumn("status", status)
        .select(
            "message_id",
            "harvest_id",
            "status",
            F.when(is_ready, F.col("request_type")).alias("request_type"),
            F.when(is_ready, build_request_url()).alias("url"),
            "payload",
        )
        .distinct()
    )


def classify_backlog(
    messages: DataFrame, flags: DataFrame, page_log: DataFrame
) -> DataFrame:
    """Assign each queued request the first matching ``verdict``.

    In order of precedence: ``unreadable``; ``set_done`` if its set is flagged as done; ``answered``
    if a logged page has advanced its chain past its token; ``duplicate`` if its run queued the same
    payload earlier; otherwise ``keep``. Payloads are compared by SHA-256 digest to avoid shuffling
    them.
    """
    requests = (
        envelopes.unpack(messages)
        .select(
            "message_id",
            "harvest_id",
            null_to_empty("set_spec").alias("set_spec"),
            "readable",
            (F.col("verb") == LIST_RECORDS).alias("lists_records"),
            null_to_empty("token").alias("token"),
            F.unhex(F.sha2("payload", 256)).alias("digest"),
        )
        .distinct()
    )
    answered_tokens = (
        page_log.where(rule.should_follow_token())
        .select(*CHAIN_KEY, null_to_empty("request_token").alias("token"))
        .distinct()
        .withColumn("answered", F.lit(True))
    )
    dedup_key = ["harvest_id", "digest"]
    first_ids = requests.groupBy(*dedup_key).agg(F.min("message_id").alias("first_id"))

    requests = skew_join(
        requests, flags.where("done").select(*CHAIN_KEY, "done"), CHAIN_KEY, "left"
    )
    requests = skew_join(requests, answered_tokens, [*CHAIN_KEY, "token"], "left")
    requests = skew_join(requests, first_ids, dedup_key, "left")
    verdict = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(F.col("lists_records") & F.col("done"), "set_done")
        .when(F.col("lists_records") & F.col("answered"), "answered")
        .when(F.col("first_id") < F.col("message_id"), "duplicate")
        .otherwise(KEEP)
    )
    return requests.select("message_id", "harvest_id", verdict.alias("verdict"))
