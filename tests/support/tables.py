"""Builders for test input tables, response bodies and envelopes. All values are synthetic."""

import datetime
import json
import uuid
from collections.abc import Iterable
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheafline.sources.schemas import TABLES

NOON = datetime.datetime(2024, 6, 1, 12, tzinfo=datetime.timezone.utc)
URL = "http://example.org/oai2"


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + datetime.timedelta(seconds=seconds)


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each input table as a single Parquet file and return the folder path."""
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def add_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def papers(*author_lists: Iterable[str]) -> list[dict]:
    """Build stored paper rows with only the key columns and authors populated."""
    return [
        {"paper_id": f"p{index:04d}", "set_spec": "a", "authors": list(authors)}
        for index, authors in enumerate(author_lists)
    ]


def record_xml(
    identifier: str, datestamp: str = "2024-01-01", title: str | None = "T"
) -> str:
    """Build a record element, marked as deleted if ``title`` is ``None``."""
    fields = f"<identifier>{identifier}</identifier><datestamp>{datestamp}</datestamp>"
    if title is None:
        return f'<record><header status="deleted">{fields}</header></record>'
    metadata = f"<metadata><eprintRaw><title>{title}</title></eprintRaw></metadata>"
    return f"<record><header>{fields}</header>{metadata}</record>"


def page_xml(records: str | int, token: str = "", size: int | None = None) -> str:
    """Build a ListRecords page from record XML or a count of empty records."""
    records = "<record/>" * records if isinstance(records, int) else records
    if size is not None:
        attributes = f'cursor="0" completeListSize="{size}"'
        records += f"<resumptionToken {attributes}>{escape(token)}</resumptionToken>"
    return f"<OAI-PMH><ListRecords>{records}</ListRecords></OAI-PMH>"


def sets_xml(*specs: str) -> str:
    """Build a ListSets response body."""
    sets = "".join(f"<set><setSpec>{spec}</setSpec></set>" for spec in specs)
    return f"<OAI-PMH><ListSets>{sets}</ListSets></OAI-PMH>"


def envelope(
    response: str | None = None,
    token: str = "",
    seen: int | str = 0,
    expected: int | str = -1,
    **parameters: str,
) -> str:
    """Build a JSON envelope for ListRecords on set ``a``, unless overridden by ``parameters``."""
    referrer = {
        "base_url": URL,
        "request_type": "GET",
        "current_size": str(seen),
        "complete_size": str(expected),
        "parameters": json.dumps({"verb": "ListRecords", "set": "a", **parameters}),
        "resumptionToken": json.dumps(
            {"value": token, "cursor": "0", "complete_size": "0"}
        ),
    }
    body = {} if response is None else {"response": response}
    return json.dumps({"referrer": json.dumps(referrer), **body})


def make_messages(*payloads: str | None) -> list[dict]:
    """Build queue messages for run 1, with IDs starting at 0."""
    return [
        {
            "message_id": index,
            "harvest_id": 1,
            "queued_at": at(index),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def responses(*bodies: str | None, first_id: int = 0, **columns) -> list[dict]:
    """Build consecutive ListRecords responses for set ``a`` in run 1, unless overridden by ``columns``."""
    common_fields = {
        "harvest_id": 1,
        "verb": "ListRecords",
        "set_spec": "a",
        "fetched_at": NOON,
        **columns,
    }
    return [
        {
            "response_id": first_id + index,
            "page_seq": index,
            "body": body,
            **common_fields,
        }
        for index, body in enumerate(bodies)
    ]
