"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every filter that it
    pushes past the projection, which would parse a document once per condition. It cannot inline
    through a generator, so exploding a single-element array acts as an optimization barrier.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))
