"""Jobs that report on the stored papers."""

from pyspark.sql import DataFrame, SparkSession

from sheafline.operators import catalogue
from sheafline.sources.tables import read_table


def _read_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "stored_papers")


def merge_cross_listed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the cross-listed copies of each paper into one row and report which are stale."""
    return catalogue.merge_cross_listed(_read_store(spark, sf_dir))


def set_hierarchy_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct papers per set, rolled up through the set hierarchy."""
    return catalogue.set_hierarchy_counts(_read_store(spark, sf_dir))


def set_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the papers shared by each pair of sets, which harvesting both would fetch twice."""
    return catalogue.set_overlap(_read_store(spark, sf_dir))


def monthly_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new papers and revisions per category and month, with each category's growth."""
    return catalogue.monthly_submissions(_read_store(spark, sf_dir))


def revision_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report revision frequency and the time between revisions per primary category."""
    return catalogue.revision_intervals(_read_store(spark, sf_dir))


def author_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the author index: paper count, active period and main category per author name."""
    return catalogue.author_profiles(_read_store(spark, sf_dir))


def top_authors_per_category(
    spark: SparkSession, sf_dir: str, *, places: int = 10
) -> DataFrame:
    """List the most prolific authors of each category."""
    return catalogue.top_authors_per_category(_read_store(spark, sf_dir), places)


def coauthor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the weighted edge list of the co-author graph."""
    return catalogue.coauthor_pairs(_read_store(spark, sf_dir))
