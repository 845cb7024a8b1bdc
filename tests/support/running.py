"""Helpers for inspecting query plan metrics and testing long-running jobs."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from sheafline.streaming.runtime import CLOSED_MARKER


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows scanned before filtering. The plan must have one scan and no shuffles."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def standing(job: Callable[[], DataFrame], input_dir: Path) -> Iterator[Future]:
    """Run a polling job in a background thread and mark its input as closed on exit."""
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(job)
        finally:
            (input_dir / CLOSED_MARKER).touch()


def wait_until(
    condition: Callable[[], object], job: Future, timeout_seconds: float = 120
) -> None:
    """Poll until the condition is true, failing if the job exits or the timeout expires first."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.2)
