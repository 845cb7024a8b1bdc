"""The catalogue (the paper store deduplicated to one row per paper) and reports built on it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheafline.functions import sets
from sheafline.functions.text import filter_non_blank, null_to_zero
from sheafline.functions.times import SECONDS_PER_DAY, is_later, utc_day
from sheafline.operators.once import with_column_once
from sheafline.operators.papers import PAPER_CONTENT
from sheafline.operators.skew import (
    Ordering,
    with_prefix_aggregates,
    skew_join,
    explode_pairs,
    total,
)

_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Revision intervals are bucketed into blocks of 2**36 microseconds (about 19 hours).
_INTERVAL_BLOCK_BITS = 36


def _latest_row_agg(*columns: str) -> Column:
    """Aggregate to the given columns of a paper's latest row, breaking ties by lowest set spec."""
    sort_key = F.struct(
        F.col("publish_date").isNull(), -F.unix_date("publish_date"), "set_spec"
    )
    return F.min_by(F.struct(*columns), sort_key).alias("current")


def get_current_papers(store: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each paper's latest row. Other columns are not shuffled."""
    papers = store.groupBy("paper_id").agg(_latest_row_agg(*columns))
    return papers.select("paper_id", "current.*")


def distinct_names(names: Column | str) -> Column:
    """Return a paper's distinct non-blank authors or categories, in order of first occurrence."""
    return F.array_distinct(filter_non_blank(names))


def primary_category() -> Column:
    """Return a paper's first non-blank category."""
    return F.get(filter_non_blank("categories"), 0)


def primary_subject() -> Column:
    """Return the subject of a paper's primary category: the part before the first dot."""
    return F.substring_index(primary_category(), ".", 1)


def merge_cross_listed(store: DataFrame) -> DataFrame:
    """Return each paper's latest row, all its sets, and the sets that hold an outdated copy."""
    copies = F.sort_array(F.collect_list(F.struct("set_spec", "publish_date"))).alias(
        "copies"
    )
    outdated_copies = F.filter(
        "copies",
        lambda copy: is_later(F.col("current.publish_date"), copy["publish_date"]),
    )
    return (
        store.groupBy("paper_id")
        .agg(_latest_row_agg(*PAPER_CONTENT), copies)
        .select(
            "paper_id",
            F.col("copies.set_spec").alias("set_specs"),
            outdated_copies["set_spec"].alias("outdated_sets"),
            "current.*",
        )
    )


def set_hierarchy_counts(store: DataFrame) -> DataFrame:
    """Count the papers in each set and ancestor set, both directly and including descendants."""
    memberships = (
        store.withColumn("counted_in", F.explode(sets.lineage("set_spec")))
        .groupBy("counted_in", "paper_id")
        .agg(F.bool_or(F.col("set_spec") == F.col("counted_in")).alias("direct"))
    )
    return (
        memberships.groupBy(F.col("counted_in").alias("set_spec"))
        .agg(
            F.count_if("direct").alias("direct_papers"),
            F.count("*").alias("total_papers"),
        )
        .select(
            "set_spec",
            sets.depth("set_spec").alias("depth"),
            "direct_papers",
            "total_papers",
        )
    )


def set_overlap(store: DataFrame) -> DataFrame:
    """Compute the shared paper count and Jaccard similarity of each pair of overlapping sets.

    Papers are pre-aggregated by their combination of sets, so pairs are generated once per
    combination rather than once per paper.
    """
    combinations = (
        store.groupBy("paper_id")
        .agg(F.sort_array(F.collect_set("set_spec")).alias("sets"))
        .groupBy("sets")
        .agg(F.count("*").alias("papers"))
    )
    overlaps = (
        explode_pairs(combinations, "sets")
        .groupBy(F.col("low").alias("set_a"), F.col("high").alias("set_b"))
        .agg(F.sum("papers").alias("shared_papers"))
    )
    set_sizes = store.groupBy("set_spec").count()
    for side in "ab":
        overlaps = skew_join(
            overlaps, set_sizes.toDF(f"set_{side}", f"papers_{side}"), [f"set_{side}"]
        )
    union_size = F.col("papers_a") + F.col("papers_b") - F.col("shared_papers")
    return overlaps.withColumn("jaccard", F.col("shared_papers") / union_size)


def _with_version_timeline(papers: DataFrame) -> DataFrame:
    """Drop incomplete ``versions``, sort by number and keep the earliest date for each number."""
    complete_versions = F.filter(
        "versions",
        lambda v: v["version_num"].isNotNull() & v["submission_date"].isNotNull(),
    )
    deduplicated_versions = F.filter(
        "versions",
        lambda v, i: ~v["version_num"].eqNullSafe(
            F.get("versions", i - 1)["version_num"]
        ),
    )
    papers = with_column_once(papers, "versions", F.sort_array(complete_versions))
    return with_column_once(papers, "versions", deduplicated_versions)


def monthly_submissions(store: DataFrame) -> DataFrame:
    """Count new papers and revisions per category and month, with a running total of papers."""
    submissions = (
        _with_version_timeline(get_current_papers(store, "categories", "versions"))
        .select(F.explode(distinct_names("categories")).alias("category"), "versions")
        .select("category", F.inline("versions"))
        .where(F.col("version_num") >= 1)
    )
    month = F.trunc(utc_day("submission_date"), "month").alias("month_start")
    monthly_counts = submissions.groupBy("category", month).agg(
        F.count_if(F.col("version_num") == 1).alias("new_papers"),
        F.count_if(F.col("version_num") > 1).alias("revisions"),
    )
    # Window partitions stay small: each category now has at most twelve rows per year.
    cumulative_window = Window.partitionBy("category").orderBy("month_start")
    return monthly_counts.withColumn(
        "papers_to_date", F.sum("new_papers").over(cumulative_window)
    )


def revision_intervals(store: DataFrame) -> DataFrame:
    """Compute revised paper counts and days between revisions for each primary category.

    The median and the 90th percentile are exact. They are derived from a cumulative count over the
    sorted intervals, so no single task has to hold all of a category's intervals.
    """

    def micros_to_next_version(version: Column, index: Column) -> Column:
        next_version = F.get("versions", index + 1)
        start, end = (
            F.unix_micros(v["submission_date"]) for v in (version, next_version)
        )
        return F.when(
            next_version["version_num"] - 1 == version["version_num"], end - start
        )

    papers = (
        _with_version_timeline(get_current_papers(store, "categories", "versions"))
        .select(
            primary_category().alias("category"),
            F.array_compact(F.transform("versions", micros_to_next_version)).alias(
                "intervals"
            ),
        )
        .where(F.col("category").isNotNull())
    )
    counts = papers.groupBy("category").agg(
        F.count("*").alias("n_papers"),
        F.count_if(F.array_size("intervals") > 0).alias("n_revised"),
        null_to_zero(F.sum(F.array_size("intervals"))).alias("n_intervals"),
    )
    intervals = papers.select("category", F.explode("intervals").alias("micros"))
    by_duration = Ordering(
        ["category"], ["micros"], [F.shiftright("micros", _INTERVAL_BLOCK_BITS)]
    )
    cumulative_counts = with_prefix_aggregates(
        intervals.groupBy("category", "micros").count(),
        by_duration,
        shorter=total(F.col("count")),
    )

    def percentile_days(percent: int) -> Column:
        meets_rank = 100 * (
            null_to_zero("shorter") + F.col("count")
        ) >= percent * F.col("n_intervals")
        return F.min(F.when(meets_rank, F.col("micros"))) / _MICROS_PER_DAY

    percentiles = (
        skew_join(cumulative_counts, counts, ["category"])
        .groupBy("category")
        .agg(
            percentile_days(50).alias("median_days"),
            percentile_days(90).alias("p90_days"),
        )
    )
    return counts.join(percentiles, "category", "left")


def author_profiles(store: DataFrame) -> DataFrame:
    """Return each author's paper counts, active date range and most frequent category."""
    papers = get_current_papers(
        store, "publish_date", "authors", "categories"
    ).withColumns(
        {
            "authors": distinct_names("authors"),
            "categories": distinct_names("categories"),
        }
    )
    # A null category is the author's rollup row, so one pass gives per-category and total counts.
    is_rollup = F.col("category").isNull()
    categories_with_rollup = F.concat(F.array(F.lit(None).cast("string")), "categories")
    category_stats = (
        papers.withColumns(
            {"categories": categories_with_rollup, "solo": F.size("authors") == 1}
        )
        .select("*", F.posexplode("authors").alias("place", "author"))
        .withColumn("category", F.explode("categories"))
        .groupBy("author", "category")
        .agg(
            F.count("*").alias("n_papers"),
            F.count_if(F.col("place") == 0).alias("n_first"),
            F.count_if("solo").alias("n_solo"),
            F.min("publish_date").alias("first_date"),
            F.max("publish_date").alias("last_date"),
        )
    )
    metric_columns = ("n_papers", "n_first", "n_solo", "first_date", "last_date")
    most_frequent_first = F.struct(is_rollup, -F.col("n_papers"), "category")
    return category_stats.groupBy("author").agg(
        *(F.max(F.when(is_rollup, F.col(name))).alias(name) for name in metric_columns),
        F.min_by("category", most_frequent_first).alias("main_category"),
    )


def top_authors_per_category(store: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` authors by paper count in each category, breaking ties by name."""
    counts = (
        get_current_papers(store, "authors", "categories")
        .select(F.explode(distinct_names("categories")).alias("category"), "authors")
        .select("category", F.explode(distinct_names("authors")).alias("author"))
        .groupBy("category", "author")
        .agg(F.count("*").alias("n_papers"))
    )
    # Spark applies the limit in each task before it shuffles for the window.
    rank_window = Window.partitionBy("category").orderBy(F.desc("n_papers"), "author")
    return counts.select(
        "category",
        F.row_number().over(rank_window).alias("place"),
        "author",
        "n_papers",
    ).where(F.col("place") <= top_n)


def coauthor_pairs(store: DataFrame) -> DataFrame:
    """Build the co-author edge list. A paper with k authors adds weight 1/(k-1) to each pair.

    The output grows quadratically with the longest author list. Papers with the same set of authors
    are exploded only once, and the network analyses avoid building the edge list altogether.
    """
    teams = (
        get_current_papers(store, "publish_date", "authors")
        .groupBy(F.sort_array(distinct_names("authors")).alias("team"))
        .agg(F.count("*").alias("n_papers"), F.max("publish_date").alias("last_date"))
        .withColumn("weight", F.try_divide("n_papers", F.size("team") - 1))
    )
    return (
        explode_pairs(teams, "team")
        .groupBy(F.col("low").alias("author_a"), F.col("high").alias("author_b"))
        .agg(
            F.sum("n_papers").alias("n_papers"),
            F.sum("weight").alias("weight"),
            F.max("last_date").alias("last_date"),
        )
    )


def frequent_authors(store: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the authors who appear on at least ``min_share`` of all papers, with their counts."""
    n_papers = store.agg(F.count_distinct("paper_id")).scalar()
    return (
        get_current_papers(store, "authors")
        .select(F.explode(distinct_names("authors")).alias("author"))
        .groupBy("author")
        .agg(F.count("*").alias("n_papers"))
        .where(F.col("n_papers") >= F.round(min_share * n_papers, 6))
    )
