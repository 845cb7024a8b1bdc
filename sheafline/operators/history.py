"""Change tracking for records across deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheafline.functions.times import day_of, is_later, utc_day
from sheafline.operators.audits import verify_completions
from sheafline.operators.selection import filter_with_identifier
from sheafline.operators.skew import (
    Ordering,
    highest,
    with_prefix_aggregates,
    skew_join,
    top_row_per_key,
    rebalance_if_sparse,
)
from sheafline.protocol import CHAIN_KEY

# Each record's deliveries are split into blocks spanning 16,384 consecutive ids.
_DELIVERY_BLOCK_BITS = 14

# Sentinel lookback (``reach``) values for runs with no start date and with no date bounds at all.
_NO_START, _NO_BOUNDS = 2**31 - 2, 2**31 - 1


def _delivery_ordering(records: DataFrame, *keys: str) -> Ordering:
    block = F.shiftright("delivery_id", _DELIVERY_BLOCK_BITS)
    return rebalance_if_sparse(Ordering(keys, ["delivery_id"], [block]), records)


def build_change_feed(records: DataFrame) -> DataFrame:
    """Compare each delivery with its base, the newest prior delivery of the same record and set.

    ``change_kind`` is ``new``, ``updated``, ``unchanged``, ``deleted``, ``restored``, or ``stale``
    if the base is newer. Metadata is compared by SHA-256 digest to avoid shuffling the text.
    """
    metadata = F.to_json(
        F.struct("title", "authors", "categories", "abstract", "versions")
    )
    deliveries = filter_with_identifier(records).select(
        "delivery_id",
        "set_spec",
        "oai_identifier",
        "deleted",
        day_of("datestamp").alias("day"),
        F.unhex(F.sha2(metadata, 256)).alias("digest"),
    )
    arrival_order = _delivery_ordering(records, "oai_identifier", "set_spec")
    latest_delivery = highest(F.struct("day", "delivery_id", "deleted", "digest"))

    base = F.col("base")
    change_kind = (
        F.when(is_later(base["day"], F.col("day")), "stale")
        .when(F.col("deleted") & base["deleted"], "unchanged")
        .when(F.col("deleted"), "deleted")
        .when(base.isNull(), "new")
        .when(base["deleted"], "restored")
        .when(F.col("digest") == base["digest"], "unchanged")
        .otherwise("updated")
    )
    return with_prefix_aggregates(
        deliveries.distinct(), arrival_order, base=latest_delivery
    ).select(
        "delivery_id",
        "set_spec",
        "oai_identifier",
        base["delivery_id"].alias("base_delivery_id"),
        change_kind.alias("change_kind"),
    )


def compute_mirror_staleness(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each endpoint's dated and outdated deliveries, and compute their lag in days.

    A delivery is outdated if any endpoint had already delivered its record with a later datestamp.
    """
    day = day_of("datestamp").alias("day")
    dated = filter_with_identifier(records).select(
        "delivery_id", "harvest_id", "oai_identifier", day
    )
    dated = dated.where(F.col("day").isNotNull()).distinct()
    arrival_order = _delivery_ordering(records, "oai_identifier")
    with_latest_day = with_prefix_aggregates(
        dated, arrival_order, newest=highest(F.col("day"))
    )

    days_behind = F.when(F.col("newest") > F.col("day"), F.date_diff("newest", "day"))
    run_stats = with_latest_day.groupBy("harvest_id").agg(
        F.count("*").alias("n_deliveries"),
        F.count(days_behind).alias("n_outdated"),
        F.sum(days_behind).alias("days_behind"),
        F.max(days_behind).alias("max_days_behind"),
    )
    return (
        run_stats.join(runs, "harvest_id")
        .groupBy("base_url")
        .agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            F.sum("n_outdated").alias("n_outdated"),
            F.try_divide(F.sum("days_behind"), F.sum("n_outdated")).alias(
                "mean_days_behind"
            ),
            F.max("max_days_behind").alias("max_days_behind"),
        )
    )


def find_vanished_records(
    records: DataFrame, states: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find records that an endpoint's set stopped delivering without reporting them as deleted.

    A record has vanished if a chain of that set should have redelivered it. The chain must be
    complete and verified to have stored as many distinct records as expected. Its run must have
    started on a day after the last delivery and requested all changes since the record's datestamp
    or earlier; for a record without a datestamp, the run must have had no date bounds.
    ``missed_by`` is the qualifying run with the longest lookback.
    """
    source_key = ["base_url", "set_spec"]
    deliveries = filter_with_identifier(records).select(
        *CHAIN_KEY,
        "oai_identifier",
        "delivery_id",
        "deleted",
        day_of("datestamp").alias("stamp_day"),
        utc_day("fetched_at").alias("day"),
    )
    deliveries = top_row_per_key(
        deliveries, [*CHAIN_KEY, "oai_identifier"], "delivery_id"
    )
    with_endpoint = skew_join(
        deliveries, runs.select("harvest_id", "base_url"), ["harvest_id"]
    )
    latest = top_row_per_key(
        with_endpoint, [*source_key, "oai_identifier"], "delivery_id"
    ).where(~F.col("deleted"))

    # Union chains and records into one sequence per set, newest first, to avoid a range join.
    verified = (
        verify_completions(states, records, runs).where("verified").select(*CHAIN_KEY)
    )
    events = latest.unionByName(
        _get_open_ended_chains(verified, runs), allowMissingColumns=True
    )
    events = events.withColumns(
        {
            "age": -F.unix_date("day"),
            "is_chain": F.col("proof").isNotNull(),
            "number": F.coalesce("delivery_id", "proof.harvest_id"),
        }
    )
    block = F.struct("age", "is_chain", F.shiftright("number", _DELIVERY_BLOCK_BITS))
    blocks = [block] if _delivery_ordering(records).blocks else None
    newest_first = Ordering(source_key, ["age", "is_chain", "number"], blocks)
    return (
        with_prefix_aggregates(events, newest_first, later=highest(F.col("proof")))
        .where(~F.col("is_chain"))
        .where(
            F.coalesce(-F.unix_date("stamp_day"), F.lit(_NO_BOUNDS))
            <= F.col("later.reach")
        )
        .select(
            *source_key,
            "oai_identifier",
            F.col("delivery_id").alias("last_delivery_id"),
            F.col("later.harvest_id").alias("missed_by"),
        )
    )


def _get_open_ended_chains(chains: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the chains that requested all changes up to the ``day`` their run started.

    ``proof.reach`` measures the chain's lookback: the earlier its start date, the larger the value.
    """
    start_day = utc_day("started_at")
    unbounded_lookback = F.when(day_of("until_date").isNull(), _NO_BOUNDS).otherwise(
        _NO_START
    )
    lookback = F.coalesce(-F.unix_date(day_of("from_date")), unbounded_lookback)
    coverage = F.struct(lookback.alias("reach"), "harvest_id")
    return (
        skew_join(chains, runs, ["harvest_id"])
        .where(F.coalesce(day_of("until_date"), start_day) >= start_day)
        .select("base_url", "set_spec", start_day.alias("day"), coverage.alias("proof"))
    )


def build_validity_periods(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per record and change date, valid until the next one."""
    dated = filter_with_identifier(records).select(
        "oai_identifier",
        day_of("datestamp").alias("valid_from"),
        "delivery_id",
        "deleted",
        "title",
        "categories",
    )
    dated = dated.where(F.col("valid_from").isNotNull())
    latest_per_day = top_row_per_key(
        dated, ["oai_identifier", "valid_from"], "delivery_id"
    )

    # Deduplication leaves at most one row per record and day, which bounds the window size.
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("oai_identifier").orderBy("valid_from")
    )
    return latest_per_day.withColumn("valid_to", valid_to).select(
        "oai_identifier",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "delivery_id",
        "deleted",
        "title",
        "categories",
    )
