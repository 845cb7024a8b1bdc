"""Tests for reading WARC archives split at arbitrary byte offsets, and for the writer's output."""

import gzip
import random

import pyarrow as pa
import pytest

from sheafline.llm.warc import read_archives, write_archives
from sheafline.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    encode_record,
    read_records_in_range,
)
from tests.llm.corpus import make_df, random_text
from tests.support.compare import assert_same_rows


def member(record_id, block, level=6):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-06-01T12:00:00Z",
    }
    return encode_record(fields, block, level)


def read_record_ids(archive, split_bytes):
    reader = pa.BufferReader(archive)
    starts = range(0, len(archive), split_bytes)
    splits = (
        read_records_in_range(reader, start, min(start + split_bytes, len(archive)))
        for start in starts
    )
    return [record.fields["warc-record-id"] for split in splits for record in split]


def random_bytes(n_bytes, seed):
    return random.Random(seed).randbytes(n_bytes)


@pytest.mark.parametrize("split_bytes", [1, 2, 3, 97, 10**6])
def test_ignores_gzip_magic_bytes_and_nested_archives_inside_records(split_bytes):
    blocks = [
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        member("inner", b"x") * 3,
        b"",
    ]
    archive = b"".join(member(i, block, level=0) for i, block in enumerate(blocks))
    assert read_record_ids(archive, split_bytes) == ["0", "1", "2", "3"]


@pytest.mark.parametrize("split_bytes", [5000, 16_384, 70_000])
def test_reads_records_spanning_multiple_splits(split_bytes):
    nested = b"".join(member("inner", random_bytes(3000, seed)) for seed in range(60))
    blocks = [
        random_bytes(200_000, 1),
        nested,
        *(random_bytes(4000, seed) for seed in range(40)),
    ]
    archive = b"".join(member(i, block, level=0) for i, block in enumerate(blocks))
    assert read_record_ids(archive, split_bytes) == list(map(str, range(42)))


@pytest.mark.parametrize("place", [0, 19_990, 20_500, 123_456, -3])
def test_detects_truncated_or_corrupt_archive(place):
    # Check a truncated archive first, then one with a single corrupted byte.
    archive = bytearray(
        b"".join(member(seed, random_bytes(1000, seed)) for seed in range(200))
    )
    with pytest.raises(CorruptArchiveError):
        read_record_ids(bytes(archive[:-1]), 20_000)
    archive[place] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_record_ids(bytes(archive), 20_000)


@pytest.mark.parametrize(
    ("header", "body", "payload"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"2\r\nab\r\n4;x=y\r\nc\r\nd\r\n0\r\n\r\n",
            b"abc\r\nd",
        ),
        (b"transfer-encoding:Chunked", b"2\r\nab\r\nFF\r\ncut off", b"abcut off"),
        (b"Transfer-Encoding: chunked", b"0\r\n\r\n", b""),
        (b"Transfer-Encoding: chunked", b"<p>joined</p>", b"<p>joined</p>"),
        (b"X-Former-Transfer-Encoding: chunked", b"2\r\nab", b"2\r\nab"),
    ],
)
def test_parses_http_responses_from_other_crawlers(header, body, payload):
    fields = {
        "content-type": "application/http",
        "warc-target-uri": "<http://example.org/>",
    }
    record = WarcRecord(
        0, 0, fields, b"HTTP/1.1 200 OK\r\n" + header + b"\r\n\r\n" + body
    )
    assert (record.url, record.payload) == ("http://example.org/", payload)


def test_pages_round_trip_with_small_splits(spark, tmp_path):
    pages = [(i, random_text(i, i), f"http://example.org/{i}") for i in range(150)]
    output_dir = tmp_path / "crawl é"
    manifest = write_archives(make_df(spark, pages, "pages"), str(output_dir)).collect()
    assert sorted(row.file for row in manifest) == sorted(
        file.name for file in output_dir.iterdir()
    )
    assert sum(row.n_records for row in manifest) == 150
    first_archive = gzip.decompress((output_dir / manifest[0].file).read_bytes())
    assert first_archive.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )

    # Simulate files left behind by a lost executor.
    (output_dir / "_attempt-lost").write_bytes(member("lost", b"x")[:-5])
    (output_dir / "empty.warc.gz").touch()
    records = read_archives(spark, str(output_dir), split_bytes=1500).collect()
    assert_same_rows(
        [(row.page_id, row.payload.decode(), row.url) for row in records], pages
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, pages, "pages"), str(output_dir))
