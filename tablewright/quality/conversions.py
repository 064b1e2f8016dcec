"""Strict type conversion: a column is cast only if every value is valid for the target type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, as_column, as_tuple, quoted
from tablewright.functions import is_json, strict_cast
from tablewright.session import create_report_df
from tablewright.warehouse import Relation, Writer

_REPORT_SCHEMA = (
    "column_name STRING, target_type STRING, value_count BIGINT, bad_count BIGINT, "
    "converted BOOLEAN"
)


@dataclass(frozen=True)
class Conversion:
    """A cast of ``column`` to a Spark type, or to ``json`` (validated and stored as a string)."""

    column: str
    target_type: str
    stored_as: str | None = None

    def misfits(self) -> Column:
        """Return a predicate matching values that cannot be converted. Nulls are always valid."""
        value = as_column(self.column)
        if self.target_type == "json":
            return ~is_json(value)
        return value.isNotNull() & value.try_cast(self.target_type).isNull()

    def converted(self) -> Column:
        """Return the column cast to the target type."""
        data_type = "string" if self.target_type == "json" else self.target_type
        return strict_cast(self.column, data_type).alias(self.stored_as or self.column)


def store_converted(
    table: Relation, df: DataFrame, conversions: Sequence[Conversion], keep: Names
) -> DataFrame:
    """Write the ``keep`` columns and the successful conversions, and report on every conversion.

    All conversions are validated in a single pass. The report has ``column_name``, ``target_type``,
    ``value_count`` (non-null values), ``bad_count`` and ``converted``.
    """
    counts = df.agg(
        *(
            F.array(F.count(quoted(conv.column)), F.count_if(conv.misfits()))
            for conv in conversions
        )
    ).first()
    results = list(zip(conversions, counts, strict=True))
    converted_columns = [
        conv.converted() for conv, (_, bad_count) in results if not bad_count
    ]
    Writer(table).replace(df.select(*map(quoted, as_tuple(keep)), *converted_columns))
    report_rows = [
        (conv.column, conv.target_type, total, bad_count, not bad_count)
        for conv, (total, bad_count) in results
    ]
    return create_report_df(table.spark, report_rows, _REPORT_SCHEMA)
