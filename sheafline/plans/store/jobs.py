"""Jobs that write the paper store. Each returns its output as read back.

``deleted_papers`` holds tombstones alongside the store, so a later merge cannot restore a deleted
paper from a stale record. An in-place merge (same input and output directory) rewrites only the set
partitions with changes and, in a large partition, only the files containing the affected papers.
``rewrite`` forces a full rewrite, after which the store no longer depends on earlier versions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.functions.text import is_blank
from sheafline.operators import bodies, store
from sheafline.operators.papers import PAPER_CONTENT, PAPER_KEY
from sheafline.protocol import RAW_FORMAT
from sheafline.session import get_qualified_uri
from sheafline.sources.documents import as_documents, read_documents
from sheafline.sources.published import (
    JSON_LINES,
    PARQUET_BY_SET,
    Outputs,
    read_or_empty,
    run_concurrently,
)
from sheafline.sources.revisions import Revision
from sheafline.sources.scratch import materialize
from sheafline.sources.tables import read_table


def _read_deletions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read only the deletions from the harvested records, to avoid shuffling all papers again."""
    return store.newest_changes(
        read_table(spark, sf_dir, "harvested_records").where("deleted")
    )


def _merge_into_store(
    sf_dir: str, outputs: Outputs, changes: DataFrame, gone: DataFrame, rewrite: bool
) -> DataFrame:
    """Merge ``changes`` into the store and the deletions in ``gone`` into its tombstones; publish both."""
    spark = outputs.spark
    in_place = not rewrite and get_qualified_uri(spark, sf_dir) == get_qualified_uri(
        spark, outputs.folder
    )

    def build_revision(
        table_name: str, table_df: DataFrame, keys: DataFrame | None
    ) -> Revision:
        return Revision(table_df, outputs.path(table_name), PARQUET_BY_SET, keys)

    changed_keys, deleted_keys = (
        materialize(df.select(*PAPER_KEY), "changing-papers") if in_place else None
        for df in (changes, gone)
    )
    deletions = read_or_empty(spark, f"{sf_dir}/deleted_papers", store.DELETION_FIELDS)
    papers_revision = build_revision(
        "stored_papers", read_table(spark, sf_dir, "stored_papers"), changed_keys
    )
    deletions_revision = build_revision("deleted_papers", deletions, deleted_keys)
    effective_changes = store.not_outdated(
        changes, build_revision("deleted_papers", deletions, changed_keys).rows
    )
    merged, _ = run_concurrently(
        spark,
        partial(
            papers_revision.publish,
            store.apply_changes(papers_revision.rows, effective_changes),
        ),
        partial(
            deletions_revision.publish,
            store.latest_deletions(gone, deletions_revision.rows),
        ),
    )
    return merged.unionByName(
        papers_revision.untouched.withColumn("action", F.lit("kept"))
    )


def load_paper_store(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    raw_format: str = RAW_FORMAT,
) -> DataFrame:
    """Build the store from fetched XML, keeping the latest record for each paper and set.

    Writes ``stored_papers`` (partitioned by set), ``deleted_papers``, ``quarantined_bodies``
    and ``quarantined_records``.
    """
    pages = bodies.parse_record_pages(
        read_table(spark, sf_dir, "responses"), raw_format
    )
    staged = materialize(
        store.sift_records(bodies.flatten_records_with_failures(pages)),
        "sifted-records",
    )
    records = bodies.get_decoded_records(staged)
    deletions = store.latest_deletions(store.newest_changes(records.where("deleted")))
    return Outputs(spark, output_dir, "load-paper-store").publish_all(
        stored_papers=(store.papers_of(records), PARQUET_BY_SET),
        deleted_papers=(deletions, PARQUET_BY_SET),
        quarantined_bodies=bodies.get_failed_bodies(staged),
        quarantined_records=records.where(F.col("oai_identifier").isNull()),
    )["stored_papers"]


def write_papers(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the store using only the log of harvested records.

    Writes ``stored_papers`` (partitioned by set) and ``deleted_papers``.
    """
    changes = store.newest_changes(
        read_table(spark, sf_dir, "harvested_records"), "delivery_id"
    )
    deletions = store.latest_deletions(_read_deletions(spark, sf_dir))
    return Outputs(spark, output_dir, "write-papers").publish_all(
        stored_papers=(
            store.surviving_papers(changes).drop("delivery_id"),
            PARQUET_BY_SET,
        ),
        deleted_papers=(deletions, PARQUET_BY_SET),
    )["stored_papers"]


def merge_paper_store(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert harvested records into the store. An older delivery never overwrites a newer one.

    Writes ``stored_papers`` (partitioned by set), ``deleted_papers``, and ``quarantine`` for
    records without an identifier.
    """
    records = read_table(spark, sf_dir, "harvested_records")
    changes = store.newest_changes(records, "delivery_id")
    outputs = Outputs(spark, output_dir, "merge-paper-store")
    records_without_id = records.where(is_blank("oai_identifier")).distinct()
    merged, _ = run_concurrently(
        spark,
        partial(
            _merge_into_store,
            sf_dir,
            outputs,
            changes,
            _read_deletions(spark, sf_dir),
            rewrite,
        ),
        partial(outputs.publish, "quarantine", records_without_id),
    )
    return merged


def merge_refetched_records(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    raw_format: str = RAW_FORMAT,
    rewrite: bool = False,
) -> DataFrame:
    """Upsert single-record fetch responses into the store, across all sets of each paper.

    Writes ``stored_papers`` (partitioned by set) and ``deleted_papers``.
    """
    records = bodies.extract_single_records(
        read_table(spark, sf_dir, "responses"), raw_format
    )
    stored_papers = read_table(spark, sf_dir, "stored_papers")
    changes = store.refetched_changes(
        materialize(records, "single-records"), stored_papers
    )
    outputs = Outputs(spark, output_dir, "merge-refetched-records")
    return _merge_into_store(
        sf_dir, outputs, changes, changes.where("deleted"), rewrite
    )


def export_paper_documents(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the store for bulk import into a document database.

    Writes ``documents`` as JSON Lines, one document per line.
    """
    documents = as_documents(read_table(spark, sf_dir, "stored_papers"))
    outputs = Outputs(spark, output_dir, "export-paper-documents")
    outputs.publish("documents", documents, JSON_LINES)
    published = read_documents(spark, outputs.current_folder("documents"))
    return published.select("paper_id", F.col("set").alias("set_spec"), *PAPER_CONTENT)
