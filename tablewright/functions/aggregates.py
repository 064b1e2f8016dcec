"""Aggregate expressions whose null handling differs from the closest Spark built-in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, as_column


def count_true(flag: ColumnOrName) -> Column:
    """Count true values. If all values are null, return null where ``count_if`` returns 0."""
    return F.sum(as_column(flag).cast("int"))


def sum_for_category(
    measure: ColumnOrName, category: ColumnOrName, pivot_value: object
) -> Column:
    """Sum ``measure`` where ``category`` equals ``pivot_value``. Other rows contribute 0."""
    return F.sum(
        F.when(as_column(category) == pivot_value, as_column(measure)).otherwise(0)
    )
