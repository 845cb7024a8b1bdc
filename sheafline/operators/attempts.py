"""Analyze the fetcher's retries and request pacing from its HTTP attempt log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.functions.text import null_to_zero
from sheafline.functions.times import millis_between, time_bucket
from sheafline.operators.skew import (
    Ordering,
    last_non_null,
    with_prefix_aggregates,
    skew_join,
    rebalance_if_skewed,
)
from sheafline.protocol import (
    ATTEMPT_KEY,
    BACKOFF_STEP_S,
    CHAIN_KEY,
    HTTP_OK,
    HTTP_THROTTLED,
    MAX_ATTEMPTS,
    PAGE_KEY,
    PAUSE_S,
)

# An inactivity gap longer than this ends a session.
SESSION_GAP_S = 300

# A page logged more than this long after an attempt belongs to a different attempt.
MAX_PARSE_LAG_S = 3600

HEALTH_SUM_COLUMNS = (
    "n_attempts",
    "n_ok",
    "n_throttled",
    "n_transport_errors",
    "n_timed",
    "ok_ms",
)


def attempt_order() -> Ordering:
    """Return the chronological ordering of a run's single client, bucketed by hour and second."""
    order_cols = ["started_at", "set_spec", "page_seq", "attempt"]
    buckets = [time_bucket("started_at", seconds) for seconds in (3600, 1)]
    return Ordering(["harvest_id"], order_cols, buckets)


def succeeded() -> Column:
    """Return whether an attempt received HTTP 200. Never null."""
    return F.col("http_status").eqNullSafe(HTTP_OK)


def backoff_s() -> Column:
    """Return the linear backoff after an attempt, in seconds. Transport errors incur no backoff."""
    delay_s = BACKOFF_STEP_S * F.col("attempt").cast("bigint")
    return F.when(F.col("http_status") != HTTP_OK, delay_s).otherwise(0)


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Resolve each request's outcome from its first success, or else its last allowed attempt.

    ``result`` is ``ok``, ``http_error``, ``transport_error``, or ``open`` while that last attempt
    is missing. Totals cover the attempts up to and including the deciding one.
    """

    # Pivoting on the attempt number also deduplicates log lines, so a single shuffle suffices.
    def pivot_attempt(attempt_number: int) -> Column:
        def max_for_attempt(value: Column) -> Column:
            return F.max(F.when(F.col("attempt") == attempt_number, value))

        return F.struct(
            max_for_attempt(F.col("attempt")).alias("attempt"),
            max_for_attempt(F.col("http_status")).alias("http_status"),
            max_for_attempt(backoff_s()).alias("backoff_s"),
            max_for_attempt(null_to_zero("elapsed_ms")).alias("elapsed_ms"),
        )

    def sum_field(field: str) -> Column:
        return F.aggregate(
            "tries", F.lit(0).cast("bigint"), lambda acc, x: acc + x[field]
        )

    is_terminal = succeeded() | (F.col("attempt") == MAX_ATTEMPTS)
    cutoff_attempt = F.coalesce("deciding_attempt", F.lit(MAX_ATTEMPTS))
    last_status = F.try_element_at("tries", F.lit(-1))["http_status"]
    result = (
        F.when(F.col("deciding_attempt").isNull(), "open")
        .when(last_status == HTTP_OK, "ok")
        .when(last_status.isNull(), "transport_error")
        .otherwise("http_error")
    )
    next_step = (
        F.when(result == "open", "wait")
        .when(result == "transport_error", "requeue")
        .otherwise("parse")
    )
    return (
        attempts.where(F.col("attempt").between(1, MAX_ATTEMPTS))
        .groupBy(*PAGE_KEY)
        .agg(
            F.min(F.when(is_terminal, F.col("attempt"))).alias("deciding_attempt"),
            F.array(*map(pivot_attempt, range(1, MAX_ATTEMPTS + 1))).alias("tries"),
        )
        .withColumn(
            "tries", F.filter("tries", lambda x: x["attempt"] <= cutoff_attempt)
        )
        .select(
            *PAGE_KEY,
            result.alias("result"),
            "deciding_attempt",
            F.size("tries").cast("bigint").alias("attempts"),
            sum_field("backoff_s").alias("backoff_s"),
            sum_field("elapsed_ms").alias("elapsed_ms"),
            next_step.alias("next_step"),
            F.size(F.filter("tries", lambda x: x["attempt"] > 1)).alias("retries"),
        )
    )


def compute_fetch_stats(resolved_requests: DataFrame) -> DataFrame:
    """Compute each chain's request counts and total and maximum latency, including backoff."""
    latency_ms = F.col("elapsed_ms") + 1000 * F.col("backoff_s")
    return resolved_requests.groupBy(*CHAIN_KEY).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("result") == "ok").alias("n_ok"),
        F.sum("retries").alias("n_retries"),
        F.sum(latency_ms).alias("total_ms"),
        F.max(latency_ms).alias("max_ms"),
    )


def find_pacing_violations(attempts: DataFrame) -> DataFrame:
    """Find attempts that a run's single client made before the required pause and backoff ended."""
    current = F.struct(
        "set_spec",
        "page_seq",
        "started_at",
        "elapsed_ms",
        backoff_s().alias("backoff_s"),
    )
    previous = F.col("previous")
    is_same_request = (previous["set_spec"] == F.col("set_spec")) & (
        previous["page_seq"] == F.col("page_seq")
    )
    pause_ms = millis_between(previous["started_at"], "started_at") - null_to_zero(
        previous["elapsed_ms"]
    )
    required_ms = 1000 * (
        previous["backoff_s"] + F.when(is_same_request, 0).otherwise(PAUSE_S)
    )
    ordering = rebalance_if_skewed(attempt_order(), attempts)
    return (
        with_prefix_aggregates(
            attempts.distinct(), ordering, previous=last_non_null(current)
        )
        .select(
            *ATTEMPT_KEY, pause_ms.alias("pause_ms"), required_ms.alias("required_ms")
        )
        .where(F.col("pause_ms") < F.col("required_ms"))
    )


def compute_parse_lag(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the lag between each successful fetch and its parse. Both inputs may be streaming."""
    deadline = F.col("started_at") + F.expr(f"INTERVAL {MAX_PARSE_LAG_S} SECONDS")
    lag_ms = millis_between("started_at", "logged_at") - null_to_zero("elapsed_ms")
    return (
        attempts.where(succeeded())
        .join(pages, list(PAGE_KEY))
        .where(F.col("logged_at").between(F.col("started_at"), deadline))
        .select(*ATTEMPT_KEY, lag_ms.alias("lag_ms"), "page_status")
    )


def compute_hourly_health(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Aggregate already deduplicated attempts by endpoint and hour; see :func:`merge_hourly_health`."""
    ok_ms = F.when(succeeded(), F.col("elapsed_ms"))
    per_run = attempts.groupBy("harvest_id", F.window("started_at", "1 hour")).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(succeeded()).alias("n_ok"),
        F.count_if(F.col("http_status").isin(*HTTP_THROTTLED)).alias("n_throttled"),
        F.count_if(F.col("http_status").isNull()).alias("n_transport_errors"),
        F.count(ok_ms).alias("n_timed"),
        F.sum(ok_ms).alias("ok_ms"),
    )
    with_endpoint = skew_join(
        per_run, runs.select("harvest_id", "base_url"), ["harvest_id"]
    )
    return merge_hourly_health(
        with_endpoint.withColumn("hour_start", F.col("window.start"))
    )


def merge_hourly_health(hourly_health: DataFrame) -> DataFrame:
    """Sum partial health metrics by endpoint and hour."""
    sums = (F.sum(name).alias(name) for name in HEALTH_SUM_COLUMNS)
    return hourly_health.groupBy("base_url", "hour_start").agg(*sums)


def build_health_report(hourly_health: DataFrame) -> DataFrame:
    """Replace ``ok_ms`` and ``n_timed`` with the mean duration of successful attempts."""
    return hourly_health.withColumn(
        "mean_ok_ms", F.try_divide("ok_ms", "n_timed")
    ).drop("ok_ms", "n_timed")


def sessionize_attempts(attempts: DataFrame) -> DataFrame:
    """Split each run's already deduplicated attempts into sessions at gaps over five minutes."""
    # Attempts in the same gap-sized time bucket always share a session, so pre-aggregate them.
    buckets = attempts.groupBy(
        "harvest_id", time_bucket("started_at", SESSION_GAP_S)
    ).agg(
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.count("*").alias("n_attempts"),
        F.count_if(succeeded()).alias("n_ok"),
    )
    return merge_sessions(buckets)


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge a run's sessions that overlap or are at most ``SESSION_GAP_S`` seconds apart."""
    agg_exprs = [
        F.min("first_started_at").alias("first_started_at"),
        F.max("last_started_at").alias("last_started_at"),
        F.sum("n_attempts").alias("n_attempts"),
        F.sum("n_ok").alias("n_ok"),
    ]
    bucket = time_bucket("first_started_at", SESSION_GAP_S).alias("slot")
    per_bucket = sessions.groupBy("harvest_id", bucket).agg(*agg_exprs)

    # Each run now has at most 288 rows per day regardless of volume, so a plain window is skew-safe.
    window = Window.partitionBy("harvest_id").orderBy("slot")
    previous_end = F.max("last_started_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_us = F.unix_micros("first_started_at") - F.unix_micros(previous_end)
    return (
        per_bucket.withColumn("begins", idle_us > SESSION_GAP_S * 1_000_000)
        .withColumn("session", F.count_if("begins").over(window))
        .groupBy("harvest_id", "session")
        .agg(*agg_exprs)
        .drop("session")
    )
