"""Harvest planning: determine what remains to be harvested."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheafline.functions import progress as rule
from sheafline.functions.papers import paper_id
from sheafline.functions.times import day_of, is_later, utc_day
from sheafline.operators.requests import as_requests, with_run_settings
from sheafline.operators.selection import filter_with_identifier
from sheafline.operators.skew import skew_join, top_row_per_key
from sheafline.protocol import CHAIN_KEY, GET_RECORD, LIST_RECORDS, PAUSE_S, RAW_FORMAT

# Identifies a feed across runs: one set from one endpoint in one metadata format.
FEED_KEY = ("base_url", "metadata_prefix", "set_spec")

# Default start date for a harvest with no lower bound.
_MIN_DATE = "0001-01-01"


def compute_coverage(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the requested date range of each chain of a known run, and whether it is ``complete``.

    The range is capped at the run's start date, since a run cannot have seen later changes.
    """
    return with_run_settings(states.select(*CHAIN_KEY, "state"), runs).select(
        *FEED_KEY,
        "harvest_id",
        (F.col("state") == rule.COMPLETE).alias("complete"),
        F.coalesce(day_of("from_date"), F.lit(_MIN_DATE).cast("date")).alias(
            "first_day"
        ),
        F.least(utc_day("started_at"), day_of("until_date")).alias("last_day"),
    )


def plan_incremental_harvest(coverage: DataFrame) -> DataFrame:
    """Return each feed's watermark, the last day covered by a complete chain, and that chain's run.

    The next harvest starts on that day because it was only partially harvested. A null watermark
    means that a full harvest is required.
    """
    candidate = F.struct(
        F.col("last_day").alias("next_from_date"),
        F.col("harvest_id").alias("basis_harvest_id"),
    )
    watermark = F.max(F.when(F.col("complete"), candidate)).alias("furthest")
    return coverage.groupBy(*FEED_KEY).agg(watermark).select(*FEED_KEY, "furthest.*")


def build_incremental_requests(plan: DataFrame) -> DataFrame:
    """Build the first request for each feed in an incremental plan."""
    from_date = F.col("next_from_date").cast("string").alias("from_date")
    return as_requests(plan.select(*FEED_KEY, from_date), LIST_RECORDS)


def find_coverage_gaps(coverage: DataFrame) -> DataFrame:
    """Find the uncovered date ranges between the complete chains of each feed."""
    ranges = (
        coverage.where(F.col("complete") & (F.col("first_day") <= F.col("last_day")))
        .groupBy(*FEED_KEY, "first_day")
        .agg(F.max("last_day").alias("last_day"))
    )
    # Each window partition has at most one row per day, regardless of the number of runs.
    preceding_window = (
        Window.partitionBy(*FEED_KEY)
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.select(
            *FEED_KEY,
            F.date_add(F.max("last_day").over(preceding_window), 1).alias("gap_from"),
            F.date_sub("first_day", 1).alias("gap_until"),
        )
        .withColumn("n_days", F.date_diff("gap_until", "gap_from") + 1)
        .where(F.col("n_days") > 0)
    )


def plan_record_refetch(headers: DataFrame, store: DataFrame) -> DataFrame:
    """Compare each paper's latest listed header with the store and return the required ``action``.

    The action is ``fetch_new``, ``fetch_changed`` or ``remove``. ``harvest_id`` identifies the run
    that listed the header.
    """
    listed = filter_with_identifier(headers).select(
        paper_id("oai_identifier").alias("paper_id"),
        "oai_identifier",
        day_of("datestamp").alias("listed_date"),
        "deleted",
        "harvest_id",
        "response_id",
        "pos",
    )
    listed = listed.where(F.col("listed_date").isNotNull())
    latest_headers = top_row_per_key(
        listed, ["paper_id"], "listed_date", "response_id", "pos"
    )
    stored = store.groupBy("paper_id").agg(
        F.max("publish_date").alias("stored_date"), F.lit(True).alias("stored")
    )

    deleted, listed_date, stored_date = map(
        F.col, ("deleted", "listed_date", "stored_date")
    )
    action = (
        F.when(F.col("stored").isNull(), F.when(~deleted, "fetch_new"))
        .when(deleted & ~is_later(stored_date, listed_date), "remove")
        .when(~deleted & is_later(listed_date, stored_date), "fetch_changed")
    )
    return (
        latest_headers.join(stored, "paper_id", "left")
        .withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select(
            "paper_id",
            "oai_identifier",
            "action",
            "listed_date",
            "stored_date",
            "harvest_id",
        )
    )


def build_refetch_requests(
    plan: DataFrame, runs: DataFrame, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Build a raw-format request for each record to fetch, using the endpoint that listed it."""
    fetches = plan.where(F.col("action") != "remove").select(
        "harvest_id", "oai_identifier", F.lit(raw_format).alias("metadata_prefix")
    )
    with_endpoints = skew_join(
        fetches, runs.select("harvest_id", "base_url"), ["harvest_id"], "left"
    )
    return as_requests(with_endpoints, GET_RECORD)


def plan_set_selection(store: DataFrame) -> DataFrame:
    """Flag the sets ``needed`` to cover every stored paper when larger sets are harvested first.

    ``new_papers`` counts a set's papers that are in no earlier set, and ``exclusive_papers`` those
    that are in no other set. Ties in size are broken by set name.
    """
    set_sizes = store.groupBy("set_spec").agg(F.count("*").alias("n_papers"))
    largest_set = F.min_by("set_spec", F.struct(-F.col("n_papers"), "set_spec"))
    contributions = (
        skew_join(store.select("paper_id", "set_spec"), set_sizes, ["set_spec"])
        .groupBy("paper_id")
        .agg(largest_set.alias("set_spec"), F.count("*").alias("n_sets"))
        .groupBy("set_spec")
        .agg(
            F.count("*").alias("new_papers"),
            F.count_if(F.col("n_sets") == 1).alias("exclusive_papers"),
        )
    )
    plan = set_sizes.join(contributions, "set_spec", "left").fillna(0)
    return plan.withColumn("needed", F.col("new_papers") > 0)


def compute_remaining_work(states: DataFrame, page_log: DataFrame) -> DataFrame:
    """Estimate the minimum remaining records, requests and time for each run with open chains.

    Assumes that each chain continues at its largest page size so far and needs at least one more
    request.
    """
    page_sizes = page_log.groupBy(*CHAIN_KEY).agg(F.max("n_records").alias("page_size"))
    remaining_records = F.greatest(F.col("expected") - F.col("seen"), F.lit(0))
    page_size = F.greatest("page_size", F.lit(1))
    remaining_requests = (
        F.call_function("div", F.greatest(remaining_records - 1, F.lit(0)), page_size)
        + 1
    )
    return (
        states.where(F.col("state").isin(*rule.NEEDS_REQUEST))
        .join(page_sizes, list(CHAIN_KEY), "left")
        .groupBy("harvest_id")
        .agg(
            F.count("*").alias("open_sets"),
            F.count_if(F.col("expected").isNull()).alias("unsized_sets"),
            F.sum(remaining_records).alias("remaining_records"),
            F.sum(remaining_requests).alias("remaining_requests"),
        )
        .withColumn("min_seconds", PAUSE_S * F.col("remaining_requests"))
    )
