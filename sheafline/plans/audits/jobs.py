"""Jobs that detect silent failures in a harvest."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import audits, bodies, history, parser
from sheafline.plans.inputs import read_flags, read_logged_states
from sheafline.protocol import RAW_FORMAT
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_table


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each run's fetch attempts, pages, stored records and duration."""
    table_names = ("harvest_runs", "fetch_attempts", "page_log", "harvested_records")
    return audits.build_run_report(
        *(read_table(spark, sf_dir, name) for name in table_names)
    )


def paging_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each chain's pagination for lost tokens, token loops and cursor jumps."""
    return audits.audit_paging(read_table(spark, sf_dir, "page_log"))


def page_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the page ranges missing from each chain's log."""
    return audits.find_page_gaps(read_table(spark, sf_dir, "page_log"))


def retry_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the periods when a chain appeared to be rate limited, and whether it recovered."""
    return audits.find_retry_episodes(read_table(spark, sf_dir, "page_log"))


def token_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each endpoint's resumption token lifetime, which limits how long a run can pause."""
    page_log = read_table(spark, sf_dir, "page_log")
    return audits.estimate_token_lifetimes(
        page_log, read_table(spark, sf_dir, "harvest_runs")
    )


def audit_carried_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find queued pages with corrupted counters, which the parser would not validate."""
    steps = parser.trace_steps(read_table(spark, sf_dir, "parser_queue"))
    return audits.audit_carried_counters(materialize(steps, "parser-steps"))


def reconcile_record_counts(
    spark: SparkSession, sf_dir: str, *, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """List the pages whose logged record count does not match the stored records."""
    table_names = ("page_log", "harvested_records", "harvest_runs")
    tables = (read_table(spark, sf_dir, name) for name in table_names)
    return audits.reconcile_record_counts(*tables, raw_format)


def verify_completions(
    spark: SparkSession, sf_dir: str, *, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Find sets that reached their expected size despite duplicate or missing records."""
    return audits.verify_completions(
        materialize(read_logged_states(spark, sf_dir), "chain-states"),
        read_table(spark, sf_dir, "harvested_records"),
        read_table(spark, sf_dir, "harvest_runs"),
        raw_format,
    )


def reconcile_set_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the sets whose done flag is inconsistent with their page log."""
    return audits.reconcile_set_status(
        read_flags(spark, sf_dir), read_logged_states(spark, sf_dir)
    )


def set_list_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the sets that each endpoint added or removed between consecutive runs."""
    listings = materialize(
        bodies.extract_listed_chains(read_table(spark, sf_dir, "responses")), "listings"
    )
    return audits.detect_set_list_changes(
        listings, read_table(spark, sf_dir, "harvest_runs")
    )


def mirror_staleness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which endpoints serve stale records, and how far they lag behind."""
    records = read_table(spark, sf_dir, "harvested_records")
    return history.compute_mirror_staleness(
        records, read_table(spark, sf_dir, "harvest_runs")
    )


def vanished_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the records that an endpoint dropped from a set without reporting a deletion."""
    return history.find_vanished_records(
        read_table(spark, sf_dir, "harvested_records"),
        materialize(read_logged_states(spark, sf_dir), "chain-states"),
        read_table(spark, sf_dir, "harvest_runs"),
    )
