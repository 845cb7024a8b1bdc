"""Tests for sharding by extendible hashing, checked against a sequential reference."""

import gzip
import json
import random

from pyspark.sql import functions as F

from sheafline.llm import sharding
from sheafline.llm.sharding import assign_buckets, split_buckets, write_shards
from tests.llm.corpus import random_text
from tests.support.compare import assert_same_rows


def assign_buckets_sequentially(entries, max_bytes, depth=0):
    """Return (hash, bucket depth, bucket prefix) for each entry, splitting one bucket at a time."""
    if sum(size for _, size in entries) <= max_bytes or len(dict(entries)) == 1:
        return [
            (hash_value, depth, hash_value % 2**64 >> 64 - depth)
            for hash_value, _ in entries
        ]
    halves = ([e for e in entries if e[0] >> 63 - depth & 1 == bit] for bit in (0, 1))
    return [
        row
        for half in halves
        for row in assign_buckets_sequentially(half, max_bytes, depth + 1)
    ]


def read_shards(output_dir):
    files = list(output_dir.glob("shard=*/*.gz"))
    assert len(files) == len({file.parent for file in files})
    return {
        file.parent.name: gzip.decompress(file.read_bytes()).splitlines()
        for file in files
    }


def test_splits_only_oversized_buckets(spark):
    rng = random.Random(1)
    entries = [
        (rng.randrange(-(2**63), 2**63), rng.randrange(1, 60)) for _ in range(300)
    ]
    shared_prefix_entries = [(2**40 * i, 150) for i in range(4)]
    entries += [*shared_prefix_entries, (-5, 900), (77 << 50, 200), (77 << 50, 200)]
    df = spark.createDataFrame(entries, "hash bigint, n_bytes bigint")
    assigned_df = assign_buckets(df, split_buckets(df, 300))
    actual = assigned_df.select("hash", "bucket.depth", "bucket.prefix").collect()
    assert_same_rows(actual, assign_buckets_sequentially(entries, 300))


def test_shards_respect_size_limit_with_hot_key_and_duplicates(spark, tmp_path):
    rows = [("hot" if i % 3 else None, random_text(10, i)) for i in range(200)]
    rows += [("copied", "the same")] * 300 + [("large", "x" * 3000)] * 2
    docs_df = spark.createDataFrame(rows, "key string, line string")
    write_shards(docs_df, str(tmp_path / "out"), F.col("key"), 2000)

    shards = read_shards(tmp_path / "out").values()
    assert all(
        sum(len(line) + 1 for line in lines) <= 2000
        for lines in shards
        if len(lines) > 1
    )
    written_rows = [json.loads(line) for lines in shards for line in lines]
    assert_same_rows([(row.get("key"), row["line"]) for row in written_rows], rows)


def test_adding_rows_moves_existing_rows_only_to_child_shards(spark, tmp_path):
    def write_and_map_shards(n_rows):
        write_shards(spark.range(n_rows), str(tmp_path / str(n_rows)), F.col("id"), 750)
        shards = read_shards(tmp_path / str(n_rows))
        return {line: shard for shard, lines in shards.items() for line in lines}

    before = write_and_map_shards(1000)
    after = write_and_map_shards(1100)
    assert all(after[line].startswith(shard) for line, shard in before.items())
    assert 0 < sum(after[line] != shard for line, shard in before.items()) < 600


def test_partition_count_scales_with_shard_count(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_TASK_BYTES", 2000)
    assigned_df = sharding.assign_shards(
        spark.range(10_000), F.col("id"), max_bytes=1000
    )
    n_shards = assigned_df.select("shard").distinct().count()
    assert assigned_df.rdd.getNumPartitions() == n_shards // 2 > 50
