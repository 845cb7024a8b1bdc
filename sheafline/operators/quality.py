"""Record-level data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheafline.functions.findings import collect_triggered_checks
from sheafline.functions.sets import belongs_to_set
from sheafline.functions.text import is_blank, null_to_zero
from sheafline.functions.times import day_of, submission_time
from sheafline.operators.skew import skew_join
from sheafline.protocol import CHAIN_KEY


def with_quality_problems(records: DataFrame) -> DataFrame:
    """Add a ``problems`` column listing every quality check that the record fails.

    A deleted record has no metadata, so only its header is checked.
    """
    version_mismatches = F.transform(
        "versions",
        lambda version, index: ~version["vno"].eqNullSafe(
            F.concat(F.lit("v"), index + 1)
        ),
    )
    header_checks = {
        "no_identifier": is_blank("oai_identifier"),
        "bad_datestamp": day_of("datestamp").isNull(),
    }
    metadata_checks = {
        "no_title": is_blank("title"),
        "no_authors": is_blank("authors"),
        "no_categories": is_blank("categories"),
        "no_abstract": is_blank("abstract"),
        "no_versions": null_to_zero(F.array_size("versions")) == 0,
        "bad_version_date": F.exists(
            "versions", lambda v: submission_time(v["vdate"]).isNull()
        ),
        "bad_version_numbers": F.array_contains(version_mismatches, True),
    }
    not_deleted = ~F.col("deleted")
    checks = header_checks | {
        name: not_deleted & condition for name, condition in metadata_checks.items()
    }
    return records.withColumn("problems", collect_triggered_checks(checks))


def find_selection_violations(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per delivery and violation of its run's requested set or date range."""
    date_bounds = runs.select(
        "harvest_id",
        day_of("from_date").alias("first_day"),
        day_of("until_date").alias("last_day"),
    )
    deliveries = records.select(
        "delivery_id",
        *CHAIN_KEY,
        belongs_to_set("set_specs", F.col("set_spec")).alias("in_set"),
        day_of("datestamp").alias("day"),
    )
    checks = {
        "outside_set": ~F.col("in_set"),
        "before_from": F.col("day") < F.col("first_day"),
        "after_until": F.col("day") > F.col("last_day"),
    }
    joined = skew_join(deliveries, date_bounds, ["harvest_id"], "left")
    return joined.select(
        "delivery_id",
        F.explode(collect_triggered_checks(checks)).alias("finding"),
        *CHAIN_KEY,
    )
