"""Null-safe table comparison. Columns are matched by case-insensitive name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import quoted
from tablewright.errors import SchemaMismatchError
from tablewright.schemas import compare_schemas, merge_schemas, conform_to_schema


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return every distinct row in either table, with its ``left_count`` and ``right_count``.

    The intersection and both differences can be derived from this single aggregation, which scans
    each table once and pre-aggregates duplicate rows before the shuffle.
    """
    added, missing, _ = compare_schemas(left.schema, right.schema)
    if added or missing:
        raise SchemaMismatchError(added, missing, [])
    schema = merge_schemas(left.schema, right.schema)
    left = conform_to_schema(left, schema).withColumn("_is_left", F.lit(True))
    right = conform_to_schema(right, schema).withColumn("_is_left", F.lit(False))
    return (
        left.union(right)
        .groupBy(*map(quoted, schema.names))
        .agg(
            F.count_if("_is_left").alias("left_count"),
            F.count_if(~F.col("_is_left")).alias("right_count"),
        )
    )


def diff_tables(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the tables, or no rows if the tables are equal.

    ``side`` names the table with more copies (``actual`` or ``expected``), and ``surplus`` is the
    number of extra copies.
    """
    count_diff = F.col("left_count") - F.col("right_count")
    return (
        compare_row_counts(actual, expected)
        .filter(count_diff != 0)
        .select(
            *map(quoted, actual.columns),
            F.when(count_diff > 0, "actual").otherwise("expected").alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )
