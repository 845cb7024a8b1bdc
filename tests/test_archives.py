"""Tests for the contents and scan pruning of the response archive and the record index."""

import datetime

import pytest
from pyspark.sql import functions as F

from sheafline.operators.sieve import within_range_of
from sheafline.plans.decoding.jobs import archive_responses, extract_records
from sheafline.plans.records import jobs
from sheafline.registry import load_sql_definition
from sheafline.sources import archive, record_index
from sheafline.sources.published import get_current_version, publish
from sheafline.sources.record_index import RecordIndex
from tests.support import model
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.running import count_scanned_rows
from tests.support.tables import write_tables

SELECTION_JOBS = [
    jobs.filter_set,
    jobs.filter_datestamp,
    jobs.get_records,
    jobs.select_records,
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_on_overlapping_inputs(job, spark, source_dir, table_name, folder):
    """Run a job on two overlapping batches of a table, then replay the second batch."""
    rows = read_table_rows(source_dir, table_name)
    third = len(rows) // 3
    for batch_id, batch in enumerate((rows[: 2 * third], rows[third:], rows[third:])):
        job(
            spark,
            write_tables(folder / f"part{batch_id}", **{table_name: batch}),
            str(folder),
        )
    return str(folder)


@pytest.fixture(scope="module")
def archive_dir(spark, messy_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("an archive")
    return run_on_overlapping_inputs(
        archive_responses, spark, messy_dir, "responses", folder
    )


@pytest.fixture(scope="module")
def messy_index(spark, messy_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("index")
    return run_on_overlapping_inputs(
        jobs.index_records, spark, messy_dir, "harvested_records", folder
    )


@pytest.fixture(scope="module")
def index(spark, sample_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sample-index"))
    jobs.index_records(spark, sample_dir, folder)
    return RecordIndex(spark, folder)


def test_archive_decodes_in_one_scan_without_shuffle(spark, archive_dir, messy_dir):
    records_df = extract_records(spark, archive_dir)
    assert_same_rows(records_df, model.extract_records(messy_dir))
    assert (
        get_executed_plan(records_df).count("FileScan"),
        get_executed_plan(records_df).count("Exchange"),
    ) == (1, 0)
    assert spark.catalog.listTables() == []


def test_bucketed_anti_join_does_not_shuffle_archived_ids(spark, archive_dir):
    version = get_current_version(spark, f"{archive_dir}/responses")
    archived_ids_df = archive._read_bucketed_ids(spark, version, "response_id")
    new_ids_df = (
        spark.range(9)
        .toDF("response_id")
        .repartition(version.note["buckets"], "response_id")
    )
    plan = get_executed_plan(
        new_ids_df.join(archived_ids_df.hint("merge"), "response_id", "left_anti")
    )
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan


def test_append_scans_only_archived_ids_in_batch_range(spark, tmp_path, monkeypatch):
    def spy_within_range_of(*args):
        scanned_counts.append(count_scanned_rows(within_range_of(*args)))
        return within_range_of(*args)

    scanned_counts = []
    monkeypatch.setattr(archive, "within_range_of", spy_within_range_of)
    # Each batch repeats the last ten IDs of the previous batch.
    for start_id in range(0, 400, 100):
        archived_df = archive.append_to_archive(
            spark.range(start_id, start_id + 110), str(tmp_path), "id", 2
        )
    assert sorted(row.id for row in archived_df.collect()) == list(range(410))
    assert scanned_counts == [110, 100, 100]

    monkeypatch.undo()
    assert archive.append_to_archive(spark.range(0), str(tmp_path), "id").count() == 410


def test_archive_responses_rejects_non_archive_table(spark, messy_dir, tmp_path):
    publish(spark.range(1), f"{tmp_path}/responses")
    with pytest.raises(ValueError, match="no archive"):
        archive_responses(spark, messy_dir, str(tmp_path))


@pytest.mark.parametrize("job", SELECTION_JOBS, ids=lambda job: job.__name__)
def test_incremental_index_results_match_sql_on_log(spark, job, messy_dir, messy_index):
    expected = run_sql(load_sql_definition(job), messy_dir)
    assert_same_rows(job(spark, messy_dir, index_dir=messy_index), expected)


@pytest.mark.parametrize("set_spec", ["lumic:a", "007", "", "LUMIC", "nowhere"])
def test_index_matches_log_scan_for_edge_case_set_specs(
    spark, messy_dir, messy_index, set_spec
):
    scanned_df = jobs.filter_set(spark, messy_dir, set_spec=set_spec)
    indexed_df = jobs.filter_set(
        spark, messy_dir, set_spec=set_spec, index_dir=messy_index
    )
    assert_same_rows(indexed_df, scanned_df)


def test_lookup_above_pushdown_limit_falls_back_to_join(
    spark, messy_dir, messy_index, monkeypatch
):
    monkeypatch.setattr(record_index, "_MAX_PUSHED_IDENTIFIERS", 1)
    result_df = jobs.get_records(spark, messy_dir, index_dir=messy_index)
    assert_same_rows(result_df, jobs.get_records(spark, messy_dir))


def test_set_filter_scans_only_matching_rows(index):
    set_df = index.of_set("lumic")
    assert (
        0 < set_df.count() == count_scanned_rows(set_df) < index.records().count() / 2
    )


def test_date_range_filter_is_pushed_down(index, settings):
    filtered_df = index.of_days(datetime.date(2024, 3, 10), datetime.date(2024, 4, 20))
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(stamp_day,2024-03-10)" in get_executed_plan(
            filtered_df
        )
    full_months_df = index.records().where(
        F.col("stamp_day").between("2024-03-01", "2024-04-30")
    )
    assert (
        0
        < filtered_df.count()
        <= count_scanned_rows(filtered_df)
        <= full_months_df.count()
    )
    assert (
        index.of_days().count()
        == index.records().where("stamp_day IS NOT NULL").count()
    )


def test_bloom_filters_skip_most_row_groups_for_small_lookup(
    spark, tmp_path, sample_dir
):
    # Each month's identifiers span the whole range, so min/max statistics cannot prune row groups.
    template_df = spark.read.parquet(f"{sample_dir}/harvested_records.parquet").limit(0)
    deliveries_df = spark.range(24_000).select(
        F.col("id").alias("delivery_id"),
        F.format_string(" oai:x:%05d", "id").alias("oai_identifier"),
        F.format_string("2024-%02d-01", F.col("id") % 12 + 1).alias("datestamp"),
    )
    index = RecordIndex(spark, str(tmp_path))
    index.add(template_df.unionByName(deliveries_df, allowMissingColumns=True))
    lookup_rows = [(f"oai:x:{number:05d}\n",) for number in range(6000, 6600, 12)]
    result_df = index.of_identifiers(
        spark.createDataFrame(lookup_rows, "oai_identifier string")
    )
    assert (result_df.count(), count_scanned_rows(result_df)) == (50, 2000)
