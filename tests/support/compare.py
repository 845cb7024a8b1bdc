"""Helpers for comparing results as multisets of rows."""

import datetime
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def read_table_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def run_sql(query: str, input_dir: str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).to_view(path.stem)
        return conn.sql(query).to_arrow_table().to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _to_hashable(field)) for name, field in value.items())
        )
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _to_hashable,
                collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} unexpected rows, such as {str(extra[:2])[:1500]}\n"
            f"{len(missing)} missing rows, such as {str(missing[:2])[:1500]}"
        )
