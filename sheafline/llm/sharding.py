"""Size-bounded sharding by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket holds the rows whose 64-bit hash starts with its ``prefix`` of ``depth`` bits. Starting
from a single bucket of depth 0, only oversized buckets are split on the next bit. As a corpus
grows, every shard that is still within the limit therefore keeps its name and its rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheafline.operators.skew import skew_join
from sheafline.session import get_shuffle_partitions
from sheafline.sources.scratch import ScratchTables

_HASH_BITS = 64

# Number of leading hash bits taken from the key's hash. The rest come from the whole row's hash.
_KEY_BITS = 32

# Number of split levels resolved in one pass over the row sizes.
_BITS_PER_PASS = 8

# A directory page covers buckets whose depths differ by less than this.
_BITS_PER_PAGE = 6

# Target bytes per write task, made up of several small shards or one large shard.
_TASK_BYTES = 256 * 2**20


def _leading_bits(
    value: Column, n_bits: Column | int, total_bits: int = _HASH_BITS
) -> Column:
    shifted = F.call_function("shiftrightunsigned", value, total_bits - F.lit(n_bits))
    return F.when(F.lit(n_bits) > 0, shifted).otherwise(0)


def split_buckets(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Split entries with ``hash`` and ``n_bytes`` columns into buckets and return the leaf buckets.

    ``overflows`` marks an oversized bucket that cannot be split because all its entries have the
    same hash. Empty buckets are omitted.
    """
    spark = entries.sparkSession
    leaf_buckets = ScratchTables(spark, "buckets")
    scratch = ScratchTables(spark, "bucket-sizes")
    for min_depth in range(0, _HASH_BITS, _BITS_PER_PASS):
        max_depth = min_depth + _BITS_PER_PASS
        entries = scratch.save(entries.select("hash", "n_bytes"))
        entries = entries.withColumn("slot", _leading_bits(F.col("hash"), max_depth))
        slots = scratch.save(
            _resolve_slot_buckets(entries, min_depth, max_depth, max_bytes)
        )
        leaf_buckets.save(
            slots.where(F.col("bucket").isNotNull()).select("bucket.*").distinct()
        )
        oversized = slots.where(F.col("bucket").isNull())
        if oversized.isEmpty():
            break
        entries = skew_join(entries, oversized, ["slot"], "left_semi")
    return leaf_buckets.read_all()


def _resolve_slot_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each ``slot`` to its shallowest enclosing ``bucket`` that needs no split, or to null."""
    agg_funcs = {"n_bytes": F.sum, "low": F.min, "high": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    slots = entries.withColumns({"low": F.col("hash"), "high": F.col("hash")}).groupBy(
        "slot"
    )
    candidates = (
        slots.agg(*agg_exprs)
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(
            "depth",
            _leading_bits(F.col("slot"), F.col("depth"), max_depth).alias("prefix"),
        )
        .agg(*agg_exprs, F.collect_list("slot").alias("slots"))
        .withColumn("overflows", F.col("n_bytes") > max_bytes)
    )
    bucket = F.struct("depth", "prefix", "overflows")
    leaf_bucket = F.when(~F.col("overflows") | (F.col("low") == F.col("high")), bucket)
    slot_buckets = candidates.select(
        F.explode("slots").alias("slot"), leaf_bucket.alias("bucket")
    )
    return slot_buckets.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def assign_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add a ``bucket`` column by looking up the leading bits of ``hash`` in the bucket directory.

    A bucket occupies every directory slot that starts with its prefix. The directory usually has
    one page; much deeper buckets get a separate page to avoid repeatedly doubling its size.
    """
    depths = sorted(depth for (depth,) in buckets.select("depth").distinct().collect())
    bucket = F.struct("depth", "prefix", "overflows")
    df = df.withColumn(
        "bucket", F.lit(None).cast(buckets.select(bucket).schema[0].dataType)
    )
    while depths:
        covered_depths = [
            depth for depth in depths if depth < depths[0] + _BITS_PER_PAGE
        ]
        depths, page_depth = depths[len(covered_depths) :], covered_depths[-1]
        n_slots = F.call_function("shiftleft", F.lit(1), page_depth - F.col("depth"))
        first_slot = F.call_function("shiftleft", "prefix", page_depth - F.col("depth"))
        page = buckets.where(F.col("depth").isin(covered_depths)).select(
            F.explode(F.sequence(first_slot, first_slot + (n_slots - 1))).alias("slot"),
            bucket.alias("entry"),
        )
        df = df.withColumn("slot", _leading_bits(F.col("hash"), page_depth))
        joined = skew_join(df, page, ["slot"], "left")
        df = joined.withColumn("bucket", F.coalesce("bucket", "entry")).drop(
            "slot", "entry"
        )
    return df


def assign_shards(df: DataFrame, key: Column, max_bytes: int) -> DataFrame:
    """Serialize each row to a JSON ``line`` and repartition by ``shard``; see :func:`write_shards`.

    The number of partitions scales with the number of buckets.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    line = F.to_json(
        F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    )
    row_bits = _HASH_BITS - _KEY_BITS
    lines = df.select(line.alias("line"), F.xxhash64(key).alias("hash")).select(
        "line",
        F.shiftleft(F.shiftright("hash", row_bits), row_bits)
        .bitwiseOR(F.shiftrightunsigned(F.xxhash64("line"), _KEY_BITS))
        .alias("hash"),
        (F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
    )
    buckets = split_buckets(lines, max_bytes)
    prefix_bits = F.lpad(F.bin("bucket.prefix"), F.col("bucket.depth"), "0")
    sharded_df = assign_buckets(lines, buckets).withColumn(
        "shard", F.concat(F.lit("h"), prefix_bits)
    )
    n_buckets, n_overflowing = buckets.agg(
        F.count("*"), F.count_if("overflows")
    ).first()
    if n_overflowing:
        overflow_df = _assign_overflow_shards(
            sharded_df.where(F.col("bucket.overflows")), max_bytes
        )
        sharded_df = (
            sharded_df.where(~F.col("bucket.overflows"))
            .select("shard", "line")
            .union(overflow_df)
        )
    n_tasks = min(n_buckets * max_bytes // _TASK_BYTES, n_buckets)
    n_tasks = max(n_tasks, get_shuffle_partitions(df.sparkSession))
    return sharded_df.select("shard", "line").repartition(n_tasks, "shard")


def _assign_overflow_shards(sharded_df: DataFrame, max_bytes: int) -> DataFrame:
    """Distribute duplicate lines, which hashing cannot separate, over as many shards as needed.

    Duplicates are counted and then regenerated, so they are never all shuffled to a single task.
    """
    capacity = F.greatest(F.floor(max_bytes / F.col("n_bytes")), F.lit(1))
    part_id = F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / capacity) - 1))
    parts = (
        sharded_df.groupBy("shard", "line", "n_bytes")
        .count()
        .withColumn("part", part_id)
    )
    n_copies = F.least(capacity, F.col("count") - F.col("part") * capacity)
    return (
        parts.withColumn("shard", F.concat_ws("-", "shard", F.md5("line"), "part"))
        .repartition(get_shuffle_partitions(sharded_df.sparkSession), "shard")
        .select("shard", "line", F.explode(F.sequence(F.lit(1), n_copies)))
        .select("shard", "line")
    )


def write_shards(
    df: DataFrame, folder: str, key: Column, max_bytes: int = 256 * 2**20
) -> None:
    """Write ``df`` to a new folder as gzipped JSON Lines, up to ``max_bytes`` per uncompressed file.

    Hashes with the bit prefix 0110 are written under ``shard=h0110``, so the leading bits of
    ``xxhash64(key)`` locate a key. A shard exactly at the limit is not split.

    Rows with the same key, including null, share a shard unless they exceed the limit on their own.
    In that case they are split by content, and exact duplicates go to a chain of overflow shards.
    A shard exceeds the limit only when it holds a single oversized row. All columns are written
    regardless of their names, and empty input produces a folder with no shards.
    """
    sharded_df = assign_shards(df, key, max_bytes)
    writer = sharded_df.write.partitionBy("shard").option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(folder, compression="gzip")


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read each record as a ``row`` struct with its ``shard``, shard depth and size in bytes."""
    shard = F.regexp_extract("_metadata.file_path", "shard=([^/]*)/[^/]*$", 1)
    return spark.read.text(folder, recursiveFileLookup=True).select(
        F.from_json("value", schema).alias("row"),
        shard.alias("shard"),
        F.length(F.regexp_extract(shard, "^h([01]*)", 1)).alias("local_depth"),
        (F.octet_length("value") + 1).cast("bigint").alias("n_bytes"),
    )
