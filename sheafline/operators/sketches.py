"""Approximate aggregates from fixed-size, mergeable sketches built independently by each task."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions.times import utc_day
from sheafline.operators.attempts import succeeded
from sheafline.operators.selection import filter_with_identifier
from sheafline.operators.skew import skew_join
from sheafline.protocol import ATTEMPT_KEY
from sheafline.session import get_shuffle_partitions

# Distinct-count sketches have 2^14 buckets, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Approximate quantiles have a relative rank error of at most 1/2,000.
_QUANTILE_ACCURACY = 2_000

# Approximate number of endpoints per tile in the pairwise sketch comparison.
_ENDPOINTS_PER_TILE = 16


def build_monthly_record_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the identifiers delivered per set and month."""
    month = F.col("month").cast("string").substr(1, len("yyyy-MM"))
    return (
        filter_with_identifier(records)
        .groupBy("set_spec", F.trunc(utc_day("fetched_at"), "month").alias("month"))
        .agg(F.hll_sketch_agg("oai_identifier", _HLL_LG_CONFIG_K).alias("sketch"))
        .select("set_spec", month.alias("period"), "sketch")
    )


def estimate_distinct_records(sketches: DataFrame) -> DataFrame:
    """Estimate distinct records per set and month, plus a per-set rollup with period ``all``."""
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("set_spec", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_records"))
    )


def estimate_latency_quantiles(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 latency of each endpoint's successful attempts."""
    latencies = attempts.where(succeeded() & F.col("elapsed_ms").isNotNull())
    latencies = latencies.select(*ATTEMPT_KEY, "elapsed_ms").distinct()
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.percentile_approx(
        "elapsed_ms", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        skew_join(latencies, runs, ["harvest_id"])
        .groupBy("base_url")
        .agg(
            F.count("*").alias("n_attempts"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def build_endpoint_sketches(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the identifiers delivered by each endpoint."""
    run_sketches = (
        filter_with_identifier(records)
        .groupBy("harvest_id")
        .agg(F.theta_sketch_agg("oai_identifier", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        run_sketches.join(runs, "harvest_id")
        .groupBy("base_url")
        .agg(F.theta_union_agg("sketch", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def endpoint_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of records for each pair of endpoints.

    Theta sketches support intersection directly, which keeps small overlaps accurate. Endpoints are
    hashed into tiles, and the self-join is partitioned by tile pair so that it runs in parallel.
    """
    n_tiles = math.ceil(sketches.count() / _ENDPOINTS_PER_TILE) or 1
    tile_id = F.pmod(F.hash("base_url"), F.lit(n_tiles))
    all_tile_ids = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            F.col("base_url").alias(f"url_{suffix}"),
            F.col("sketch").alias(f"sketch_{suffix}"),
            tile_id.alias(f"tile_{suffix}"),
            all_tile_ids.alias(f"tile_{other_suffix}"),
        ).repartition(get_shuffle_partitions(sketches.sparkSession), "tile_a", "tile_b")

    union = F.theta_union("sketch_a", "sketch_b", _HLL_LG_CONFIG_K)
    intersection = F.theta_intersection("sketch_a", "sketch_b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .where(F.col("url_a") < F.col("url_b"))
        .select(
            "url_a",
            "url_b",
            F.theta_sketch_estimate(union).alias("approx_union"),
            F.theta_sketch_estimate(intersection).alias("approx_shared"),
        )
    )
