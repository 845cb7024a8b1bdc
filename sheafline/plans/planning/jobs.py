"""Jobs that plan the next harvest."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.functions.urls import build_request_url
from sheafline.operators import bodies, envelopes, planning
from sheafline.plans.inputs import read_chain_states, read_logged_states
from sheafline.protocol import LIST_IDENTIFIERS, RAW_FORMAT
from sheafline.sources.published import JSON_LINES, Outputs
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_table


def _load_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    runs = read_table(spark, sf_dir, "harvest_runs")
    return planning.compute_coverage(read_logged_states(spark, sf_dir), runs)


def plan_incremental_harvest(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the start date of the next incremental harvest for each endpoint, format and set.

    Writes ``requests``, the first-page envelope for each.
    """
    plan = materialize(
        planning.plan_incremental_harvest(_load_coverage(spark, sf_dir)), "harvest-plan"
    )
    seed_envelopes = envelopes.to_envelopes(planning.build_incremental_requests(plan))
    Outputs(spark, output_dir, "incremental-harvest").publish(
        "requests", seed_envelopes, JSON_LINES
    )
    return plan


def date_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the date gaps between a set's completed harvests that need a backfill."""
    return planning.find_coverage_gaps(_load_coverage(spark, sf_dir))


def plan_record_refetch(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Diff cheap identifier listings against the store to plan single-record fetches and deletions.

    Writes ``work_list``, a ``GetRecord`` URL for each record to fetch.
    """
    listings = bodies.filter_by_verb(
        read_table(spark, sf_dir, "responses"), LIST_IDENTIFIERS
    )
    stored_papers = read_table(spark, sf_dir, "stored_papers")
    plan = planning.plan_record_refetch(bodies.extract_headers(listings), stored_papers)
    plan = materialize(plan, "refetch-plan")
    runs = read_table(spark, sf_dir, "harvest_runs")
    work_list = planning.build_refetch_requests(plan, runs, raw_format).select(
        "harvest_id",
        "verb",
        "oai_identifier",
        "request_type",
        build_request_url().alias("url"),
    )
    Outputs(spark, output_dir, "record-refetch").publish(
        "work_list", work_list, JSON_LINES
    )
    return plan.drop("harvest_id")


def plan_set_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find redundant sets that a harvest can skip because larger sets contain all their papers."""
    return planning.plan_set_selection(read_table(spark, sf_dir, "stored_papers"))


def estimate_remaining_work(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the remaining requests and time for each unfinished run, given the rate limit."""
    page_log = read_table(spark, sf_dir, "page_log")
    return planning.compute_remaining_work(read_chain_states(spark, sf_dir), page_log)
