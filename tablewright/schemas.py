"""Schema comparison, merging and enforcement. Columns are matched by case-insensitive name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from tablewright.errors import SchemaMismatchError
from tablewright.functions.casts import lossless_cast, strict_cast, type_family


class SchemaDifference(NamedTuple):
    """The names of the columns that differ between an actual and an expected schema."""

    added: list[str]
    missing: list[str]
    retyped: list[str]


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return the schema's fields keyed by lowercase name."""
    return {field.name.lower(): field for field in schema}


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types match, ignoring nullability, collation and string length."""
    both_strings = type_family(left) == type_family(right) == "text"
    return both_strings or left.simpleString() == right.simpleString()


def compare_schemas(expected: StructType, actual: StructType) -> SchemaDifference:
    """Return the differences between ``actual`` and ``expected``, ignoring column order."""
    expected_fields = fields_by_name(expected)
    actual_fields = fields_by_name(actual)
    return SchemaDifference(
        added=[
            field.name
            for name, field in actual_fields.items()
            if name not in expected_fields
        ],
        missing=[
            field.name
            for name, field in expected_fields.items()
            if name not in actual_fields
        ],
        retyped=[
            field.name
            for name, field in expected_fields.items()
            if name in actual_fields
            and not same_type(field.dataType, actual_fields[name].dataType)
        ],
    )


def require_same_columns(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatchError`` if the column names or types differ from ``expected``."""
    difference = compare_schemas(expected, actual)
    if any(difference):
        raise SchemaMismatchError(*difference)


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type that can hold the values of both types.

    String takes precedence over all other types. By default, Spark would coerce a string column
    to a number when combined with a numeric column, then fail on the first non-numeric value.
    """
    if same_type(left, right) or isinstance(left, StringType):
        return left
    if isinstance(right, StringType):
        return right
    coerced = F.coalesce(F.lit(None).cast(left), F.lit(None).cast(right))
    try:
        return SparkSession.active().range(0).select(coerced).schema[0].dataType
    except AnalysisException:
        return StringType()


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Merge ``incoming`` into ``existing``, widening types as needed and appending new columns."""
    merged = fields_by_name(existing)
    for name, field in fields_by_name(incoming).items():
        base_field = merged.get(name, field)
        widened_type = wider_type(base_field.dataType, field.dataType)
        merged[name] = StructField(
            base_field.name, widened_type, metadata=base_field.metadata
        )
    return StructType(list(merged.values()))


def conform_to_schema(
    df: DataFrame, schema: StructType, may_round: bool = False
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null.

    A cast that would change a value fails the job, unless ``may_round`` allows rounding.
    """
    if df.schema == schema:
        return df
    source_fields = fields_by_name(df.schema)
    column_exprs = {}
    target_schema = StructType()
    for name, field in fields_by_name(schema.toNullable()).items():
        has_length = isinstance(field.dataType, (CharType, VarcharType))
        data_type = StringType() if has_length else field.dataType
        target_schema.add(field.name, data_type, metadata=field.metadata)
        if name not in source_fields:
            column_exprs[field.name] = F.lit(None)
        elif not same_type(source_fields[name].dataType, data_type):
            lossless_expr = lossless_cast(
                field.name, source_fields[name].dataType, data_type
            )
            column_exprs[field.name] = (
                strict_cast(field.name, data_type) if may_round else lossless_expr
            )
    return df.withColumns(column_exprs).to(target_schema)
