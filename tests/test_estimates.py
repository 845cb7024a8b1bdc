"""Compare estimates with exact results on inputs too large for the sketches to be exact."""

import bisect
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sheafline.operators import catalogue, sketches
from sheafline.plans.estimates import jobs
from tests.support import model
from tests.support.compare import collect_rows, read_table_rows


def make_endpoints_df(spark, n_endpoints):
    url = F.format_string("mirror %02d", "id")
    return spark.range(n_endpoints).select(
        F.col("id").alias("harvest_id"), url.alias("base_url")
    )


def test_distinct_records_job_is_within_tolerance(spark, any_dir):
    exact_ids = defaultdict(set)
    for row in read_table_rows(any_dir, "harvested_records"):
        if identifier := model.clean(row["oai_identifier"]):
            for period in (f"{row['fetched_at']:%Y-%m}", "all"):
                exact_ids[row["set_spec"], period].add(identifier)
    rows = collect_rows(jobs.approx_distinct_records(spark, any_dir))
    actual = {(row["set_spec"], row["period"]): row["approx_records"] for row in rows}
    assert actual == pytest.approx(
        {key: len(exact_ids[key]) for key in exact_ids}, rel=0.03, abs=1
    )


def test_monthly_sketches_merge_without_double_counting(spark):
    month = F.col("id") % 2
    records_df = spark.range(600_000).select(
        F.lit("a").alias("set_spec"),
        F.timestamp_seconds(month * 40 * 86_400).alias("fetched_at"),
        (F.floor(F.col("id") / 2) + month * 100_000)
        .cast("string")
        .alias("oai_identifier"),
    )
    estimates_df = sketches.estimate_distinct_records(
        sketches.build_monthly_record_sketches(records_df)
    )
    actual = {
        row["period"]: row["approx_records"] for row in collect_rows(estimates_df)
    }
    expected = {"1970-01": 300_000, "1970-02": 300_000, "all": 400_000}
    assert actual == pytest.approx(expected, rel=0.03)


def assert_quantile_estimates(rows, durations):
    assert {row["base_url"] for row in rows} == set(durations)
    for row in rows:
        values = sorted(durations[row["base_url"]])
        assert row["n_attempts"] == len(values)
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            ranks = range(
                bisect.bisect_left(values, row[name]), bisect.bisect(values, row[name])
            )
            assert (
                min(abs(rank + 1 - quantile * len(values)) for rank in ranks)
                <= len(values) / 1000 + 1
            )


def test_latency_quantiles_job_is_within_tolerance(spark, any_dir):
    runs = model.read_runs_by_id(any_dir)
    durations = defaultdict(list)
    key_columns = ("harvest_id", "set_spec", "page_seq", "attempt")
    for row in model.distinct(any_dir, "fetch_attempts", *key_columns):
        is_timed_success = row["http_status"] == 200 and row["elapsed_ms"] is not None
        if is_timed_success and row["harvest_id"] in runs:
            durations[runs[row["harvest_id"]]["base_url"]].append(row["elapsed_ms"])
    assert_quantile_estimates(
        collect_rows(jobs.approx_latency_quantiles(spark, any_dir)), durations
    )


def test_latency_quantiles_with_many_attempts(spark):
    attempts_df = spark.range(400_000).selectExpr(
        "0L AS harvest_id",
        "'a' AS set_spec",
        "id AS page_seq",
        "1 AS attempt",
        "200 AS http_status",
        "id * id % 1000003 AS elapsed_ms",
    )
    rows = collect_rows(
        sketches.estimate_latency_quantiles(attempts_df, make_endpoints_df(spark, 1))
    )
    assert_quantile_estimates(
        rows, {"mirror 00": [n * n % 1_000_003 for n in range(400_000)]}
    )


def test_endpoint_overlap_job_matches_exact_counts(spark, any_dir):
    runs = model.read_runs_by_id(any_dir)
    exact_ids = defaultdict(set)
    for row in read_table_rows(any_dir, "harvested_records"):
        if model.clean(row["oai_identifier"]) and row["harvest_id"] in runs:
            exact_ids[runs[row["harvest_id"]]["base_url"]].add(
                model.clean(row["oai_identifier"])
            )
    assert sorted(
        map(tuple, jobs.approx_endpoint_overlap(spark, any_dir).collect())
    ) == [
        (a, b, len(exact_ids[a] | exact_ids[b]), len(exact_ids[a] & exact_ids[b]))
        for a, b in itertools.combinations(sorted(exact_ids), 2)
    ]


def test_overlap_of_many_large_endpoints(spark):
    n_endpoints, size, offset = 36, 60_000, 19_000
    endpoint_id = F.floor(F.col("id") / size)
    records_df = spark.range(n_endpoints * size).select(
        endpoint_id.alias("harvest_id"),
        (F.col("id") % size + endpoint_id * offset)
        .cast("string")
        .alias("oai_identifier"),
    )
    sketches_df = sketches.build_endpoint_sketches(
        records_df, make_endpoints_df(spark, n_endpoints)
    )
    rows = sorted(sketches.endpoint_overlap(sketches_df).collect())
    for row, (a, b) in zip(
        rows, itertools.combinations(range(n_endpoints), 2), strict=True
    ):
        intersection_size = max(size - (b - a) * offset, 0)
        union_size = 2 * size - intersection_size
        assert abs(row.approx_union - union_size) <= 0.05 * union_size
        assert (
            abs(row.approx_shared - intersection_size)
            <= 0.1 * intersection_size + 0.003 * union_size
        )


def assert_frequency_estimates(rows, counts, n_papers):
    estimates = {row["author"]: row["approx_papers"] for row in rows}
    assert len(estimates) == len(rows)
    assert {author for author in counts if counts[author] >= 0.002 * n_papers} <= set(
        estimates
    )
    for author, estimate in estimates.items():
        assert counts[author] >= 0.0015 * n_papers
        assert abs(estimate - counts[author]) <= 0.0005 * n_papers


def test_frequent_authors_job_is_within_tolerance(spark, any_dir):
    counts = {
        author: len(author_sets)
        for author, author_sets in model.group_coauthors_by_author(any_dir).items()
    }
    rows = collect_rows(jobs.approx_frequent_authors(spark, any_dir))
    assert_frequency_estimates(rows, counts, len(model.read_current_papers(any_dir)))


def test_frequent_authors_in_long_tailed_distribution(spark, settings):
    n_papers = 300_000
    papers_df = spark.range(n_papers).selectExpr(
        "string(id) AS paper_id",
        "'a' AS set_spec",
        "date '2020-01-01' AS publish_date",
        "array('rare ' || id, 'regular ' || floor(sqrt(id)), if(id % 3 = 0, 'hub', null)) authors",
    )
    counts = dict(
        papers_df.groupBy(F.get("authors", 1)).count().collect(), hub=n_papers // 3
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = dict(catalogue.frequent_authors(papers_df).collect())
    assert actual == {author: count for author, count in counts.items() if count >= 600}
