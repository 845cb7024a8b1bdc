"""Index tables for harvested records, laid out for partition pruning and data skipping.

``records_by_month`` stores each full delivery, with its datestamp parsed as ``stamp_day`` and its
trimmed ``identifier``. It is partitioned by month and sorted by day, so date range filters prune
partitions and row groups. Identifiers are unsorted, so each row group has a Bloom filter on that
column.

``records_by_set`` is an inverted index partitioned by set. Each partition holds the header and
title of every delivery that belongs to that set or one of its descendants.
"""

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.functions.sets import lineage
from sheafline.functions.text import cleaned
from sheafline.functions.times import day_of
from sheafline.operators.selection import in_date_range
from sheafline.operators.sieve import BloomFilter, within_range_of
from sheafline.operators.skew import skew_join
from sheafline.sources import published
from sheafline.sources.published import Layout
from sheafline.sources.schemas import HEADER_FIELDS, TABLES

# Use small row groups and the smallest Bloom filters that meet a 0.01% false positive rate.
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.bloom.filter.enabled#identifier": "true",
    "parquet.bloom.filter.fpp#identifier": "0.0001",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#identifier": "10",
}
_BY_MONTH_LAYOUT = Layout(
    "parquet",
    "stamp_month",
    "month",
    sorted_by=["stamp_day"],
    options=_BLOOM_FILTER_OPTIONS,
)
_BY_SET_LAYOUT = Layout("parquet", "member_of", "set", sorted_by=["stamp_day"])

_BY_MONTH_FIELDS = (
    f"{TABLES['harvested_records']}, identifier string, stamp_day date, month string"
)
_BY_SET_FIELDS = f"""
    delivery_id bigint, harvest_id bigint, set_spec string, {HEADER_FIELDS}, title string,
    stamp_day date, member_of string, `set` string
"""

# Maximum number of identifiers for predicate pushdown. Beyond this, few row groups can be skipped.
_MAX_PUSHED_IDENTIFIERS = 2000


class RecordIndex:
    """The two index tables in a directory. Appends to each are atomic and idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._by_month = f"{folder}/records_by_month"
        self._by_set = f"{folder}/records_by_set"

    def add(self, deliveries: DataFrame) -> None:
        """Add deliveries that are not yet indexed. The input must already be deduplicated."""
        dated = deliveries.withColumn("stamp_day", day_of("datestamp"))
        published.run_concurrently(
            self._spark,
            partial(
                self._extend, self._by_month, _BY_MONTH_LAYOUT, dated, _with_index_keys
            ),
            partial(
                self._extend,
                self._by_set,
                _BY_SET_LAYOUT,
                dated,
                _explode_set_memberships,
            ),
        )

    def _extend(
        self,
        table: str,
        layout: Layout,
        dated: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        if base := published.get_current_version(self._spark, table):
            indexed_ids = base.read(self._spark, "delivery_id bigint").select(
                "delivery_id"
            )
            indexed_ids = within_range_of(indexed_ids, dated, "delivery_id")
            new_ids = dated.select("delivery_id").join(
                indexed_ids, "delivery_id", "left_anti"
            )
            candidates = BloomFilter(new_ids).suspects(dated, F.col("delivery_id"))
            dated = candidates.join(new_ids, "delivery_id", "left_semi")
        published.extend(transform(dated), table, base, layout)

    def records(self) -> DataFrame:
        """Return all indexed deliveries."""
        return published.read_published(self._spark, self._by_month, _BY_MONTH_FIELDS)

    def memberships(self) -> DataFrame:
        """Return one row per delivery and set it belongs to (``member_of``)."""
        return published.read_published(self._spark, self._by_set, _BY_SET_FIELDS)

    def of_set(self, set_spec: str) -> DataFrame:
        """Return deliveries in the set or its descendants, scanning only that set's partition."""
        partition_filter = F.col("set") == published.partition_folder_name(
            F.lit(set_spec)
        )
        return self.memberships().where(
            partition_filter & (F.col("member_of") == set_spec)
        )

    def of_days(
        self,
        from_date: datetime.date | None = None,
        until_date: datetime.date | None = None,
    ) -> DataFrame:
        """Return deliveries in the inclusive date range, scanning only the matching months."""
        bounds = from_date or datetime.date.min, until_date or datetime.date.max
        partition_filter = F.col("month").between(
            *(day.isoformat()[:7] for day in bounds)
        )
        return self.records().where(
            partition_filter & in_date_range(from_date, until_date)
        )

    def of_identifiers(self, lookup_df: DataFrame) -> DataFrame:
        """Look up deliveries by trimmed ``oai_identifier``, returning that column trimmed.

        Short lists are pushed down to the scan, which uses Bloom filters to skip row groups.
        """
        key = F.col("identifier")
        keys = (
            lookup_df.select(cleaned("oai_identifier").alias("identifier"))
            .dropna()
            .distinct()
        )
        key_values = [
            value for (value,) in keys.limit(_MAX_PUSHED_IDENTIFIERS + 1).collect()
        ]
        if len(key_values) <= _MAX_PUSHED_IDENTIFIERS:
            matches = self.records().where(key.isin(key_values))
        else:
            matches = skew_join(
                BloomFilter(keys).suspects(self.records(), key), keys, ["identifier"]
            )
        return matches.withColumn("oai_identifier", key)


def _with_index_keys(dated: DataFrame) -> DataFrame:
    month = F.col("stamp_day").cast("string").substr(1, 7)
    return dated.withColumns(
        {"identifier": cleaned("oai_identifier"), "stamp_month": month}
    )


def _explode_set_memberships(dated: DataFrame) -> DataFrame:
    direct_sets = F.array_compact("set_specs")
    all_sets = F.array_distinct(F.flatten(F.transform(direct_sets, lineage)))
    header_columns = ("oai_identifier", "datestamp", "set_specs", "deleted")
    columns = (
        "delivery_id",
        "harvest_id",
        "set_spec",
        *header_columns,
        "title",
        "stamp_day",
    )
    return dated.select(*columns, F.explode(all_sets).alias("member_of"))
