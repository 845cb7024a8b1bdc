"""Utilities for limiting the off-heap memory usage of tasks, including in long-running sessions."""

import ctypes
import platform
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

# Size of the Arrow batches sent between the JVM and Python. A task holds several off-heap copies of
# a batch. The JVM pools small batches, whereas large ones make its allocator's footprint grow.
BATCH_BYTES = 2**20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# glibc mallopt options: M_TRIM_THRESHOLD (free heap to retain) and M_MMAP_THRESHOLD (mmap cutoff).
_MALLOC_OPTIONS = {-1: 32 * 2**20, -3: 4 * 2**20}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to :data:`BATCH_BYTES` unless it is already configured.

    Sessions with the recommended settings already configure it and are left unchanged. In other
    sessions the setting must persist, because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def split_into_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Split a table into record batches averaging :data:`BATCH_BYTES` each."""
    return table.to_batches(max(len(table) * BATCH_BYTES // max(table.nbytes, 1), 1))


@contextmanager
def released_memory() -> Iterator[None]:
    """Release memory freed inside the block back to the operating system.

    Python workers are reused and would otherwise retain the peak memory of their largest task.
    Large arrays are allocated outside the C heap, where huge pages would keep their memory pinned.
    """
    if platform.libc_ver()[0] == "glibc":
        for option, n_bytes in _MALLOC_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, n_bytes)
    yield
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
