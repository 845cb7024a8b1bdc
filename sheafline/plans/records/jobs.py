"""Jobs that process the log of harvested records.

Selection jobs scan the full log unless ``index_dir`` points to the output directory of
:func:`index_records`. They then read little more than the matching rows, but results are only as
fresh as the last index update.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.operators import history, papers, quality, selection
from sheafline.operators.skew import top_row_per_key
from sheafline.protocol import CHAIN_KEY
from sheafline.sources.published import Outputs, resolve_output_folder
from sheafline.sources.record_index import RecordIndex
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_distinct, read_table

_DELIVERY_COLUMNS = ("delivery_id", *CHAIN_KEY, "oai_identifier")


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "harvested_records")


def _read_deliveries(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated deliveries with only their identifiers, deleted flag and ``columns``."""
    return read_distinct(
        spark, sf_dir, "harvested_records", "oai_identifier", "deleted", *columns
    )


def index_records(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index records by day, identifier and set, and return each set's count and date range.

    Adds deliveries that are not yet indexed to ``records_by_month`` and ``records_by_set``.
    """
    index = RecordIndex(
        spark, resolve_output_folder(spark, output_dir, "index-records")
    )
    index.add(read_distinct(spark, sf_dir, "harvested_records"))
    return (
        index.memberships()
        .groupBy(F.col("member_of").alias("set_spec"))
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("stamp_day").alias("first_day"),
            F.max("stamp_day").alias("last_day"),
        )
    )


def select_records(
    spark: SparkSession,
    sf_dir: str,
    *,
    set_spec: str = "lumic",
    from_date: datetime.date | None = datetime.date(2024, 1, 1),
    until_date: datetime.date | None = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Query the index for a set's records that changed within a date range (selective harvest).

    Returns the latest matching delivery per record. Without ``index_dir``, builds an index first.
    """
    index = RecordIndex(
        spark, resolve_output_folder(spark, index_dir, "select-records")
    )
    if index_dir is None:
        index.add(read_distinct(spark, sf_dir, "harvested_records"))
    set_records = selection.filter_with_identifier(index.of_set(set_spec))
    selected = set_records.where(selection.in_date_range(from_date, until_date))
    headers = selected.select(
        "oai_identifier", "delivery_id", "stamp_day", "deleted", "title"
    )
    return top_row_per_key(headers, ["oai_identifier"], "stamp_day", "delivery_id")


def filter_set(
    spark: SparkSession,
    sf_dir: str,
    *,
    set_spec: str = "lumic",
    index_dir: str | None = None,
) -> DataFrame:
    """Select the records that belong to a set or any of its descendants."""
    columns = (*_DELIVERY_COLUMNS, "datestamp", "set_specs", "deleted", "title")
    if index_dir:
        return RecordIndex(spark, index_dir).of_set(set_spec).select(*columns)
    return (
        selection.filter_by_set(_read_records(spark, sf_dir), set_spec)
        .select(*columns)
        .distinct()
    )


def filter_datestamp(
    spark: SparkSession,
    sf_dir: str,
    *,
    from_date: datetime.date | None = datetime.date(2024, 3, 1),
    until_date: datetime.date | None = datetime.date(2024, 9, 30),
    index_dir: str | None = None,
) -> DataFrame:
    """Select the records last modified within a date range. ``None`` leaves a bound open."""
    columns = (*_DELIVERY_COLUMNS, "stamp_day", "deleted", "title")
    if index_dir:
        return (
            RecordIndex(spark, index_dir)
            .of_days(from_date, until_date)
            .select(*columns)
        )
    selected = selection.filter_by_datestamp(
        _read_records(spark, sf_dir), from_date, until_date
    )
    return selected.select(*columns).distinct()


def get_records(
    spark: SparkSession, sf_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Look up every delivery of the records requested in ``record_lookups``."""
    columns = (
        *_DELIVERY_COLUMNS,
        "datestamp",
        "deleted",
        "title",
        "authors",
        "categories",
        "abstract",
    )
    lookups = read_table(spark, sf_dir, "record_lookups")
    if index_dir:
        return RecordIndex(spark, index_dir).of_identifiers(lookups).select(*columns)
    return selection.get_records(_read_records(spark, sf_dir).select(*columns), lookups)


def build_papers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each non-deleted record to a paper with a cleaned title, typed date and array columns."""
    return papers.build_papers(
        _read_deliveries(spark, sf_dir, "set_spec", *papers.RAW_FIELDS)
    )


def paper_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each non-deleted record's author list into one row per author."""
    return papers.paper_authors(_read_deliveries(spark, sf_dir, "authors"))


def paper_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each non-deleted record's categories into one row per category."""
    return papers.paper_categories(_read_deliveries(spark, sf_dir, "categories"))


def paper_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per version of each non-deleted record, with its number and submission time."""
    return papers.paper_versions(_read_deliveries(spark, sf_dir, "versions"))


def validate_records(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate records before loading and return one row per data quality problem.

    Each distinct delivery is written either to ``accepted`` or, with its problems, to
    ``quarantine``.
    """
    validated = quality.with_quality_problems(
        read_distinct(spark, sf_dir, "harvested_records")
    )
    validated = materialize(validated, "checked-records")
    is_valid = F.size("problems") == 0
    published = Outputs(spark, output_dir, "validate-records").publish_all(
        accepted=validated.where(is_valid).drop("problems"),
        quarantine=validated.where(~is_valid),
    )
    problem = F.explode("problems").alias("problem")
    return published["quarantine"].select("delivery_id", problem, "harvest_id")


def selection_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find delivered records outside the set or date range requested by their run."""
    records = read_distinct(
        spark, sf_dir, "harvested_records", *CHAIN_KEY, "set_specs", "datestamp"
    )
    return quality.find_selection_violations(
        records, read_table(spark, sf_dir, "harvest_runs")
    )


def record_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a change feed of the deliveries, so consumers can skip no-op updates."""
    return history.build_change_feed(_read_records(spark, sf_dir))


def record_history(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each record's validity periods for point-in-time queries of the catalogue.

    Writes ``history``.
    """
    periods = history.build_validity_periods(_read_records(spark, sf_dir))
    return Outputs(spark, output_dir, "record-history").publish("history", periods)
