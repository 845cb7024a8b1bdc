"""Batched shuffle for small per-word integer records, packed many to a row.

A *record* is one column of a uint32 matrix. Its first field is the destination logical partition
(``station``). Its second is a position, which compresses best when mostly ascending. All records
from one sender to one partition are sent as a single compressed payload (``parcel``).

With very many partitions this would degrade to one row per record, so each sender emits at most
about ``_FAN_OUT`` payloads. Intermediate partitions merge and forward the records they receive, and
each hop resolves one more radix digit of the destination. Every hop is a regular Spark ``groupBy``.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sheafline.llm.memory import released_memory, split_into_batches
from sheafline.llm.words import sizes_to_offsets, find_run_starts

PAYLOAD_SCHEMA = "station int, n_records int, parcel binary"

# A million records then average over 100 per payload, and two hops reach 67 million partitions.
_FAN_OUT = 8192


@dataclass(frozen=True)
class ShuffleRouter:
    """Route records of ``width`` fields to ``n_stations`` logical partitions on ``n_tasks`` tasks.

    Rows with a null payload stay in their partition and are passed to the handler with its records.
    """

    n_stations: int
    width: int
    n_tasks: int

    def _spans(self) -> list[int]:
        """Return, for each hop, the size of the partition range a record is narrowed down to."""
        n_hops = max(math.ceil(math.log(self.n_stations, _FAN_OUT)), 1)
        radix = math.ceil(self.n_stations ** (1 / n_hops))
        return [radix**hop for hop in reversed(range(n_hops))]

    def send(self, records: np.ndarray, sender: int, hop: int = 0) -> list[dict]:
        """Pack the records leaving partition ``sender`` into one row per next-hop partition."""
        span = self._spans()[hop]
        digits = (records[0] // span).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        bounds = pairwise([*find_run_starts(digits[order]), len(order)])
        return [
            {
                "station": int(group[0, 0]) // span * span + sender % span,
                "n_records": group.shape[1],
                "parcel": pack_records(group),
            }
            for group in (
                records.take(order[start:end], axis=1) for start, end in bounds
            )
        ]

    def deliver(
        self,
        df: DataFrame,
        handler: Callable[[int, np.ndarray, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Shuffle and call ``handler`` with each partition's id, records and null-payload rows."""
        for hop in range(1, len(self._spans())):
            df = self._gather(df, self._forwarder(hop), df.schema)
        return self._gather(df, handler, schema)

    def _forwarder(self, hop: int) -> Callable:
        return lambda partition, records, local_rows: append_rows(
            local_rows, self.send(records, partition, hop)
        )

    def _records_in(self, table: pa.Table) -> np.ndarray:
        sizes = pc.if_else(table["parcel"].is_valid(), table["n_records"], 0).to_numpy()
        records = np.empty((self.width, sizes.sum()), np.uint32)
        for payload, (start, end) in zip(
            table["parcel"], pairwise(sizes_to_offsets(sizes)), strict=True
        ):
            if payload.is_valid:
                records[:, start:end] = unpack_records(
                    payload.as_buffer(), self.width, end - start
                )
        return records

    def _gather(
        self, df: DataFrame, handler: Callable, schema: StructType
    ) -> DataFrame:
        def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            local_rows = group.filter(group["parcel"].is_null())
            with released_memory():
                result = handler(key[0].as_py(), self._records_in(group), local_rows)
            return pa.Table.from_batches(split_into_batches(result), result.schema)

        # Each task gets only a few equal-sized partitions, so assign them round-robin, not by hash.
        repartitioned = df.repartitionById(self.n_tasks, "station")
        return repartitioned.groupBy("station").applyInArrow(process_group, schema)


def build_records(*numbers: np.ndarray | int) -> np.ndarray:
    """Stack the given fields into a record matrix, broadcasting scalars to all records."""
    return np.stack(np.broadcast_arrays(*numbers), dtype=np.uint32, casting="unsafe")


def append_rows(table: pa.Table, rows: list[dict]) -> pa.Table:
    """Return the table with ``rows`` appended, filling missing columns with null."""
    return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])


def pack_records(records: np.ndarray) -> bytes:
    """Compress records with zstd after delta-encoding positions and splitting into byte planes."""
    encoded = records.astype("<u4", order="C")
    encoded[1, 1:] -= records[1, :-1]
    return pa.compress(
        encoded.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True
    )


def unpack_records(parcel: bytes | pa.Buffer, width: int, n_records: int) -> np.ndarray:
    """Decode a payload produced by :func:`pack_records`."""
    planes = np.frombuffer(
        pa.decompress(parcel, 4 * width * n_records, "zstd"), np.uint8
    )
    records = np.stack(planes.reshape(4, -1), axis=1).view("<u4").reshape(width, -1)
    records[1] = np.cumsum(records[1], dtype=np.uint32)
    return records
