"""Jobs that read raw files and decode envelopes and bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheafline.functions.text import empty_to_null
from sheafline.operators import bodies, crosswalk, envelopes, fields, salvage, selection
from sheafline.operators.sieve import deduplicate_by_id
from sheafline.protocol import (
    CHAIN_KEY,
    DUBLIN_CORE,
    LIST_RECORDS,
    OLD_FORMAT,
    PAGE_KEY,
    RAW_FORMAT,
    STRUCTURED_FORMAT,
)
from sheafline.sources import landing
from sheafline.sources.archive import append_to_archive
from sheafline.sources.arrivals import iter_micro_batches
from sheafline.sources.published import (
    JSON_LINES,
    Layout,
    Outputs,
    get_current_version,
    extend,
)
from sheafline.sources.queues import read_queue_dump
from sheafline.sources.tables import read_distinct, read_table


def read_responses(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    list_all: bool = False,
) -> DataFrame:
    """Ingest a landing directory with one file per body and return each file's size and SHA-256.

    Appends files that are new since the last run to the compacted ``responses`` table. ``arrivals``
    checkpoints each directory's state, so only changed directories are listed unless ``list_all``
    is set. Without a fetcher's ``landing_dir``, stored responses are first written to ``landing``.
    """
    outputs = Outputs(spark, output_dir, "read-responses")
    if landing_dir is None:
        landing_dir = outputs.path("landing")
        landing.write_landing_files(
            read_distinct(spark, sf_dir, "responses"), landing_dir
        )
    table_path = outputs.path("responses")
    version = get_current_version(spark, table_path)
    for batch_id, batch in iter_micro_batches(
        spark, landing_dir, outputs.path("arrivals"), list_all
    ):
        if version is None or version.note.get("instalment") != batch_id:
            base_version = version if batch_id else None
            version = extend(
                batch, table_path, base_version, instalment=batch_id, distinct=True
            )
    return (
        version.read(spark)
        .withColumns(
            {
                "body_bytes": F.octet_length("body").cast("bigint"),
                "body_sha256": F.sha2("body", 256),
            }
        )
        .drop("body")
    )


def archive_responses(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    n_buckets: int | None = None,
) -> DataFrame:
    """Append a response log to a deduplicated archive and return its totals by run and verb.

    Appends to ``responses``, which is bucketed by id. Jobs that use the output directory as their
    input can skip deduplication, even if the source logs contained duplicates.
    """
    table_path = Outputs(spark, output_dir, "archive-responses").path("responses")
    responses = read_table(spark, sf_dir, "responses")
    total_bytes = F.sum(F.octet_length("body")).alias("body_bytes")
    archived = append_to_archive(responses, table_path, "response_id", n_buckets)
    return archived.groupBy("harvest_id", "verb").agg(
        F.count("*").alias("n_responses"), total_bytes
    )


def read_envelopes(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    dump_dir: str | None = None,
) -> DataFrame:
    """Load JSON Lines dumps of both queues as one typed table of requests and responses.

    Reads the ``requests`` and ``parser`` subdirectories of ``dump_dir``. If it is not given, the
    stored queues are first dumped under those names. Messages are deduplicated by id, but each
    malformed line without an id keeps its own row.
    """
    queue_tables = {"requests": "request_queue", "parser": "parser_queue"}
    if dump_dir is None:
        outputs = Outputs(spark, output_dir, "read-envelopes")
        queues = {
            name: read_table(spark, sf_dir, table)
            for name, table in queue_tables.items()
        }
        outputs.publish_all(
            **{name: (queue, JSON_LINES) for name, queue in queues.items()}
        )
        dump_paths = {name: outputs.current_folder(name) for name in queue_tables}
    else:
        dump_paths = {name: f"{dump_dir}/{name}" for name in queue_tables}
    requests, responses = (
        deduplicate_by_id(read_queue_dump(spark, path), "message_id").withColumn(
            "queue_name", F.lit(name)
        )
        for name, path in dump_paths.items()
    )
    return envelopes.unpack(requests.union(responses)).select(
        "queue_name",
        "message_id",
        "harvest_id",
        "readable",
        *envelopes.REQUEST_COLUMNS,
        empty_to_null("body").alias("body"),
    )


def route_by_verb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each response to a decoder based on its request verb rather than its body."""
    responses = read_table(spark, sf_dir, "responses").select(
        "response_id", *PAGE_KEY, "verb"
    )
    return bodies.route_by_verb(responses.distinct())


def extract_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode set listings into one row per listed set."""
    return bodies.extract_sets(read_table(spark, sf_dir, "responses")).distinct()


def extract_records(
    spark: SparkSession, sf_dir: str, *, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Decode record pages into one flat row per record."""
    # Decoded records are nearly as large as the response bodies, so deduplicate before decoding.
    responses = read_distinct(spark, sf_dir, "responses", "verb", *PAGE_KEY, "body")
    return bodies.extract_records(responses, raw_format)


def profile_record_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the XML fields that each endpoint returns, and how often each is present or blank.

    Shows which fields a fixed record schema drops. Covers record pages and single-record fetches.
    """
    pages, record_responses = (
        read_distinct(spark, sf_dir, name, "harvest_id", "verb", "body")
        for name in ("responses", "record_responses")
    )
    return fields.profile_fields(
        pages.union(record_responses), read_table(spark, sf_dir, "harvest_runs")
    )


def crosswalk_records(
    spark: SparkSession,
    sf_dir: str,
    *,
    raw_format: str = RAW_FORMAT,
    structured_format: str = STRUCTURED_FORMAT,
    old_format: str = OLD_FORMAT,
) -> DataFrame:
    """Map non-deleted records in all four metadata formats to a common paper schema."""
    responses = read_distinct(spark, sf_dir, "responses", "verb", *CHAIN_KEY, "body")
    return crosswalk.crosswalk_records(
        responses, raw_format, structured_format, old_format
    )


def salvage_records(
    spark: SparkSession, sf_dir: str, *, raw_format: str = RAW_FORMAT
) -> DataFrame:
    """Recover the valid records from truncated or incorrectly escaped pages."""
    return salvage.salvage_records(read_table(spark, sf_dir, "responses"), raw_format)


def summarize_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record page's status, record count, next token, cursor and list size."""
    return bodies.summarize_pages(read_table(spark, sf_dir, "responses")).distinct()


def list_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the record headers of all record pages and identifier pages."""
    return bodies.extract_headers(read_table(spark, sf_dir, "responses")).distinct()


def filter_format(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    raw_format: str = RAW_FORMAT,
    structured_format: str = STRUCTURED_FORMAT,
    old_format: str = OLD_FORMAT,
) -> DataFrame:
    """Partition record pages by requested format and count their records with full metadata.

    Writes ``record_pages``, partitioned by format.
    """
    pages = bodies.filter_by_verb(
        read_distinct(spark, sf_dir, "responses"), LIST_RECORDS
    )
    layout = Layout("parquet", "metadata_prefix", "format", rebalance=False)
    supported_pages = selection.filter_format(
        pages, DUBLIN_CORE, structured_format, old_format, raw_format
    )
    published = Outputs(spark, output_dir, "filter-format").publish(
        "record_pages", supported_pages, layout
    )
    return bodies.count_metadata(published, raw_format).select(
        "response_id", *CHAIN_KEY, "metadata_prefix", "n_records", "n_with_metadata"
    )
