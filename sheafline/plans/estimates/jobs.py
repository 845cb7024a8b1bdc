"""Approximate aggregation jobs that accept a known error bound for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import catalogue, sketches
from sheafline.sources.published import Outputs
from sheafline.sources.tables import read_table


def approx_distinct_records(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct record count of each set, per month and overall.

    Writes ``sketches``, one per set and month, which can be merged to cover other periods.
    """
    monthly_sketches = sketches.build_monthly_record_sketches(
        read_table(spark, sf_dir, "harvested_records")
    )
    published = Outputs(spark, output_dir, "distinct-records").publish(
        "sketches", monthly_sketches
    )
    return sketches.estimate_distinct_records(published)


def approx_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each endpoint."""
    attempts = read_table(spark, sf_dir, "fetch_attempts")
    return sketches.estimate_latency_quantiles(
        attempts, read_table(spark, sf_dir, "harvest_runs")
    )


def approx_endpoint_overlap(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the record overlap between each pair of mirrors to identify redundant ones.

    Writes ``sketches``, one per endpoint.
    """
    records = read_table(spark, sf_dir, "harvested_records")
    endpoint_sketches = sketches.build_endpoint_sketches(
        records, read_table(spark, sf_dir, "harvest_runs")
    )
    published = Outputs(spark, output_dir, "endpoint-overlap").publish(
        "sketches", endpoint_sketches
    )
    return sketches.endpoint_overlap(published)


def approx_frequent_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the author names that appear on at least 1 in 500 papers, with their paper counts.

    The counts are exact: selecting each paper's latest row costs more than counting all its authors.
    """
    frequent_authors = catalogue.frequent_authors(
        read_table(spark, sf_dir, "stored_papers")
    )
    return frequent_authors.withColumnRenamed("n_papers", "approx_papers")
