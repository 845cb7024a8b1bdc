"""Column expression for collecting the findings of named checks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_triggered_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of checks whose condition is true. Null is treated as false."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
