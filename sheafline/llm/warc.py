"""Write web pages to ``.warc.gz`` archives and read archives of any size in parallel."""

import base64
import datetime
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.llm.frames import join_sparse
from sheafline.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records_in_range,
)
from sheafline.llm.words import slice_by_bytes
from sheafline.operators.skew import skew_join
from sheafline.session import resolve_hadoop_path, get_shuffle_partitions
from sheafline.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20

_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, record_id string, refers_to_record string, "
    "page_id bigint, url string, date string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime.datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a ``response`` and the others as ``revisit`` records that refer to it. Rows that
    tie for that id, such as duplicate rows, are all responses. A null id sorts lowest. Null ids and
    URLs are omitted from the header, and null html becomes an empty payload. Other columns are
    ignored, and empty input produces no archives. Records are dated ``fetched_at`` (default: now).

    Each task writes one archive to a unique hidden temporary file. Only files from task attempts
    that Spark accepts are renamed to their final names, so a lost executor never exposes a partial
    or duplicate archive. Returns each ``file`` with its ``n_records``.
    """
    hadoop_fs, path = resolve_hadoop_path(pages.sparkSession, output_dir)
    if hadoop_fs.exists(path):
        raise FileExistsError(output_dir)
    hadoop_fs.mkdirs(path)
    output_dir = hadoop_fs.makeQualified(path).toUri().toASCIIString()
    fetched_at_utc = (fetched_at or datetime.datetime.now()).astimezone(
        datetime.timezone.utc
    )
    warc_date = fetched_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        chunk = next(chunks, None)
        if chunk is None:
            return
        fs, root = _resolve_uri(output_dir)
        temp_name = f"_attempt-{uuid.uuid4().hex}"
        n_records = 0
        with fs.open_output_stream(f"{root}/{temp_name}", compression=None) as archive:
            while chunk is not None:
                records = (
                    _encode_page_record(page, warc_date, compression_level)
                    for page in chunk.to_pylist()
                )
                archive.write(b"".join(records))
                n_records += len(chunk)
                chunk = next(chunks, None)
        final_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        yield pa.record_batch(
            {"draft": [temp_name], "file": [final_name], "n_records": [n_records]}
        )

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_uri(output_dir)
        for batch in batches:
            for archive in batch.to_pylist():
                final_path = f"{root}/{archive['file']}"
                if not fs.get_file_info(final_path).is_file:
                    fs.move(f"{root}/{archive['draft']}", final_path)
            yield batch.drop_columns("draft")

    manifest_schema = "file string, n_records bigint"
    staged = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, f"draft string, {manifest_schema}"
    )
    return materialize(
        materialize(staged, "warc-drafts").mapInArrow(commit_files, manifest_schema),
        "warc-files",
    )


def _resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", uri), safe="%/:@")
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record id and, for revisits, the id of the referenced record."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("bigint").alias("page_id")
    payload_hash = F.sha1(payload).alias("key")
    hashed_pages = pages.select(page_id, "url", payload.alias("payload"), payload_hash)
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_copies"),
        )
        .where(F.col("n_copies") > 1)
    )

    def build_record_id(page_id_col: str, url_col: str) -> Column:
        digest = F.md5(F.concat_ws(" ", "key", page_id_col, url_col))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.+)"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    return join_sparse(
        hashed_pages, materialize(originals, "warc-originals"), "left"
    ).select(
        *hashed_pages.columns,
        build_record_id("page_id", "url").alias("record_id"),
        F.when(is_revisit, build_record_id("original.page_id", "original.url")).alias(
            "refers_to"
        ),
    )


def _encode_page_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["key"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields,
        http_headers.encode() + (b"" if is_revisit else payload),
        compression_level,
    )


def read_archives(
    spark: SparkSession, input_dir: str, split_bytes: int = 64 * 2**20
) -> DataFrame:
    """Recursively read a directory's ``.warc.gz`` files, one row per record. No index is needed.

    Files are divided into splits of ``split_bytes``. A task scans its split for the gzip magic
    number, takes the first candidate that decodes to WARC records, and reads all records that start
    in the split. The split size never affects the result. Missing optional fields are null, an
    empty file or directory yields no records, and a corrupt archive fails the job with the location
    of the corruption.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for record in _read_split(split["uri"], split["start"], split["end"]):
                rows.append(_record_to_row(split["uri"], record))
                n_bytes += len(record.block) + record.end - record.offset
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    split_start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    return (
        spark.read.load(
            input_dir,
            "binaryFile",
            pathGlobFilter="*.warc.gz",
            recursiveFileLookup=True,
        )
        .where(F.col("length") > 0)
        .select(
            F.col("_metadata.file_path").alias("uri"),
            "length",
            split_start.alias("start"),
        )
        .withColumn("end", F.least(F.col("start") + split_bytes, "length"))
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(read_partition, schema)
    )


def _read_split(uri: str, start: int, end: int) -> Iterator[WarcRecord]:
    fs, path = _resolve_uri(uri)
    with fs.open_input_file(path) as archive:
        try:
            yield from read_records_in_range(archive, start, end)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{uri} is damaged {error}") from error


def _record_to_row(uri: str, record: WarcRecord) -> dict:
    page_id = record.fields.get("page-id")
    return {
        "file": uri,
        "offset": record.offset,
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id else None,
        "url": record.url,
        "date": record.fields["warc-date"],
        "payload": record.payload,
    }


def index_records(records: DataFrame) -> DataFrame:
    """Replace each record's payload with its ``payload_bytes`` and SHA-1 ``payload_digest``.

    A revisit takes both values from the response it refers to, and that page's id as ``refers_to``.
    All three are null if the response is missing from ``records``.
    """
    n_bytes = F.length("payload").cast("bigint")
    payload_stats = {"payload_bytes": n_bytes, "payload_digest": F.sha1("payload")}
    index = materialize(
        records.withColumns(payload_stats).drop("payload"), "warc-index"
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = index.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_stats,
    )
    revisits = index.where(is_revisit).drop(*payload_stats)
    resolved = skew_join(revisits, originals.distinct(), ["refers_to_record"], "left")
    return index.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)
