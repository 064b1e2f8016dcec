"""Helpers for tables in which a label column identifies successive batches or extracts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tablewright.columns import as_column, is_false_or_null
from tablewright.errors import ConfigError
from tablewright.periods import time_literal
from tablewright.schemas import fields_by_name


class SourceBatch(NamedTuple):
    """A batch of source rows and the number or timestamp that identifies it."""

    label: Any
    rows: DataFrame


def list_batch_labels(df: DataFrame, batch_column: str) -> list:
    """Return the distinct values of ``batch_column`` in ascending order."""
    labels = [row[0] for row in df.select(as_column(batch_column)).distinct().collect()]
    if None in labels:
        raise ConfigError(
            f"some rows have no {batch_column}, and so belong to no delivery"
        )
    return sorted(labels)


def iter_batches(
    df: DataFrame, batch_column: str, at_least_one: bool = False
) -> Iterator[SourceBatch]:
    """Iterate over batches in ascending order, selecting each with a pushed-down filter.

    With ``at_least_one``, an empty table yields one empty batch labelled ``None``, so that
    a job still creates its target.
    """
    labels = list_batch_labels(df, batch_column) or ([None] if at_least_one else [])
    return (_get_batch(df, batch_column, label) for label in labels)


def filter_after_batch(df: DataFrame, batch_column: str, label: str) -> DataFrame:
    """Filter out batches up to and including ``label``.

    All rows are kept if the ``label`` string cannot be cast to the column's type.
    """
    cutoff = F.lit(label).try_cast(
        fields_by_name(df.schema)[batch_column.lower()].dataType
    )
    return df.filter(is_false_or_null(as_column(batch_column) <= cutoff))


def get_first_batch(df: DataFrame, batch_column: str) -> SourceBatch:
    """Return the batch with the lowest label."""
    return _get_batch(
        df, batch_column, df.agg(F.min(as_column(batch_column))).first()[0]
    )


def get_last_batch(df: DataFrame, batch_column: str) -> SourceBatch:
    """Return the batch with the highest label."""
    return _get_batch(
        df, batch_column, df.agg(F.max(as_column(batch_column))).first()[0]
    )


def _get_batch(df: DataFrame, batch_column: str, label: Any) -> SourceBatch:
    is_timestamp_ntz = (
        fields_by_name(df.schema)[batch_column.lower()].dataType == TimestampNTZType()
    )
    label_literal = time_literal(label) if is_timestamp_ntz else F.lit(label)
    return SourceBatch(label, df.filter(as_column(batch_column) == label_literal))
