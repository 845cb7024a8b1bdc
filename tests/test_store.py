"""Tests for in-place store merges, which rewrite only the changed set partitions and files."""

from pathlib import Path

import pytest

from sheafline.plans.store import jobs
from sheafline.registry import load_sql_definition
from sheafline.sources import published, revisions
from sheafline.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql, read_table_rows
from tests.support.tables import write_tables

# Sets whose partition directories need escaping, hashing, or Spark's default partition name.
SETS = ["a", "a:b", "007", "{x}*", "50%", "é", "", None]


@pytest.fixture
def merge(spark, tmp_path):
    """Return a function merging (ID, set, date, title) into a store seeded with a paper per set."""

    def merge_changes(*changes, **options):
        records = [
            {
                "delivery_id": index,
                "oai_identifier": paper_id,
                "set_spec": spec,
                "datestamp": date,
            }
            | {"title": title, "deleted": title is None}
            for index, (paper_id, spec, date, title) in enumerate(changes)
        ]
        write_tables(tmp_path, harvested_records=records)
        merged = jobs.merge_paper_store(spark, str(tmp_path), f"{tmp_path}/", **options)
        assert_same_rows(
            merged.drop("action"), read_table(spark, str(tmp_path), "stored_papers")
        )
        return {
            (row.paper_id, row.set_spec): (row.action, row.title)
            for row in merged.collect()
        }

    write_tables(tmp_path, stored_papers=[])
    merge_changes(*(("1", spec, "2024-01-01", "old") for spec in SETS))
    return merge_changes


@pytest.fixture
def last_written(spark, tmp_path):
    """Return a function listing the partition directories written by a table's latest version."""

    def list_written_partitions(table="stored_papers"):
        version_dir = published.current_folder(
            spark, f"{tmp_path}/{table}"
        ).removeprefix("file:")
        return sorted(path.name for path in Path(version_dir).glob("set=*"))

    return list_written_partitions


def test_merge_writes_only_affected_partitions(merge, last_written):
    merged = merge(("1", "a:b", "2024-02-02", "new"), ("2", "007", "2024-02-02", "new"))
    assert last_written() == ["set=007", "set=a%3Ab"]
    assert merged == {("1", spec): ("kept", "old") for spec in SETS} | {
        ("1", "a:b"): ("replaced", "new"),
        ("2", "007"): ("inserted", "new"),
    }
    merged = merge(*(("1", spec, "2024-03-03", "new") for spec in SETS[2:]))
    assert len(last_written()) == len(SETS) - 2
    assert [key for key, (_, title) in merged.items() if title == "old"] == [("1", "a")]
    assert {action for action, _ in merge().values()} == {"kept"}
    assert last_written() == []


@pytest.fixture
def large_files(settings, monkeypatch):
    """Limit output files to five rows and disable small-file compaction."""
    monkeypatch.setattr(revisions, "SMALL_FILE_BYTES", 0)
    with settings({"spark.sql.files.maxRecordsPerFile": "5"}):
        yield


def test_merge_rewrites_only_changed_files_in_hot_partition(
    spark, merge, tmp_path, large_files, monkeypatch
):
    def count_written_rows():
        version_dir = published.current_folder(spark, f"{tmp_path}/stored_papers")
        return spark.read.schema("paper_id string").parquet(version_dir).count()

    hot = "{hot}:50%"
    before = merge(
        *((str(paper_id), hot, "2024-01-01", "old") for paper_id in range(40))
    )
    expected = dict.fromkeys(before, ("kept", "old"))

    merged = merge(("7", hot, "2024-02-02", "new"), ("40", hot, "2024-02-02", "new"))
    assert count_written_rows() == 5 + 1
    assert merged == expected | {
        ("7", hot): ("replaced", "new"),
        ("40", hot): ("inserted", "new"),
    }

    merged = merge(("7", hot, "2024-03-03", None))
    assert count_written_rows() < 5
    assert merged.keys() == {*expected, ("40", hot)} - {("7", hot)}

    # Small files are compacted as soon as their partition changes.
    monkeypatch.setattr(revisions, "SMALL_FILE_BYTES", 2**20)
    assert merge(("7", hot, "2024-02-02", "outdated")).keys() == merged.keys()
    assert count_written_rows() == 40


def test_empty_partition_is_dropped_and_tombstones_persist(merge, last_written):
    assert ("1", "a") not in merge(("1", "a", "2025-01-01", None))
    assert ("1", "007") not in merge(("1", "007", "2025-01-01", None))
    assert (last_written(), last_written("deleted_papers")) == ([], ["set=007"])
    assert len(merge(("1", "a", "2024-06-06", "outdated"))) == len(SETS) - 2


def test_merge_interrupted_before_commit_changes_nothing(
    spark, merge, tmp_path, monkeypatch
):
    def interrupt_commit(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(published, "seal", interrupt_commit)
        merge(("1", "a", "2024-02-02", "new"))
    stored = read_table(spark, str(tmp_path), "stored_papers").collect()
    assert [row.title for row in stored] == ["old"] * len(SETS)
    assert merge(("1", "a", "2024-02-02", "new"))["1", "a"] == ("replaced", "new")


def test_full_rewrite_references_no_earlier_versions(spark, merge, tmp_path):
    def count_referenced_versions():
        parts = published.get_current_version(spark, f"{tmp_path}/stored_papers").parts
        return len({part.partition("/")[0] for part in parts})

    before = merge(("2", "a", "2024-02-02", "new"))
    assert count_referenced_versions() == 2
    assert merge(rewrite=True).keys() == before.keys()
    assert count_referenced_versions() == 1


def test_partition_level_merge_matches_full_merge(spark, messy_dir, tmp_path):
    stored, records = (
        read_table_rows(messy_dir, t) for t in ("stored_papers", "harvested_records")
    )
    selected = sorted({record["set_spec"] for record in records})[::2]
    data_dir = write_tables(tmp_path, stored_papers=stored, harvested_records=[])
    jobs.merge_paper_store(spark, data_dir, data_dir)
    write_tables(
        tmp_path, harvested_records=[r for r in records if r["set_spec"] in selected]
    )
    expected = run_sql(load_sql_definition(jobs.merge_paper_store), data_dir)
    assert_same_rows(jobs.merge_paper_store(spark, data_dir, data_dir), expected)
    assert published.get_current_version(spark, f"{data_dir}/stored_papers").note


def test_file_level_merge_matches_full_merge(spark, messy_dir, tmp_path, large_files):
    stored, records = (
        read_table_rows(messy_dir, t) for t in ("stored_papers", "harvested_records")
    )
    data_dir = write_tables(tmp_path, stored_papers=stored, harvested_records=[])
    jobs.merge_paper_store(spark, data_dir, data_dir)
    write_tables(tmp_path, harvested_records=records[:: len(records) // 25])
    expected = run_sql(load_sql_definition(jobs.merge_paper_store), data_dir)
    assert_same_rows(jobs.merge_paper_store(spark, data_dir, data_dir), expected)
    parts = published.get_current_version(spark, f"{data_dir}/stored_papers").parts
    assert any(part.endswith(".parquet") for part in parts)
