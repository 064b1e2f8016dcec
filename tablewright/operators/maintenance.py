"""Bulk updates, deletes and type changes on a stored table.

Each operation is atomic. Partitions with no matching rows are not rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.columns import (
    Condition,
    all_of,
    as_column,
    as_expression,
    as_tuple,
    is_false_or_null,
    require_columns,
)
from tablewright.errors import ConfigError
from tablewright.functions.casts import as_type, strict_cast
from tablewright.schemas import fields_by_name, merge_schemas, conform_to_schema
from tablewright.warehouse import Relation, Writer


def delete_where(
    table: Relation, predicates: Condition | Sequence[Condition]
) -> Relation:
    """Delete rows that match all predicates. Rows where a predicate is null are kept."""
    if not as_tuple(predicates):
        raise ConfigError(
            "a delete needs a predicate; to remove all rows, use truncate"
        )
    condition = all_of(as_tuple(predicates))
    writer = Writer(table)
    writer.rewrite(
        change=lambda df: df.filter(is_false_or_null(condition)),
        touched=lambda: writer.partitions_with(lambda df: df.filter(condition)),
    )
    return table


def truncate(table: Relation) -> Relation:
    """Remove all rows and job checkpoints, preserving the layout and contract."""
    writer = Writer(table)
    writer.require_table()
    writer.replace(
        table.read().limit(0), writer.stored.layout, contract=writer.stored.contract
    )
    return table


def update_where(
    table: Relation,
    assignments: Mapping[str, Condition],
    predicates: Condition | Sequence[Condition] = (),
) -> Relation:
    """Apply column assignments to rows that match all predicates.

    All expressions are evaluated against the original values, and existing columns keep their
    types and comments. Columns not yet in the table are added, with null in unmatched rows.
    """
    condition = all_of(as_tuple(predicates))
    writer = Writer(table)

    def apply_updates(df: DataFrame) -> DataFrame:
        existing_fields = fields_by_name(df.schema)
        columns = {}
        for name, value in assignments.items():
            if field := existing_fields.get(name.lower()):
                new_value = strict_cast(as_expression(value), field.dataType)
                columns[field.name] = F.when(condition, new_value).otherwise(
                    as_column(field.name)
                )
            else:
                columns[name] = F.when(condition, as_expression(value))
        updated_df = df.withColumns(columns)
        return conform_to_schema(
            updated_df, merge_schemas(df.schema, updated_df.schema)
        )

    writer.rewrite(
        apply_updates, lambda: writer.partitions_with(lambda df: df.filter(condition))
    )
    return table


def retype_columns(table: Relation, types: Mapping[str, DataType | str]) -> Relation:
    """Cast columns to new types in place. Any failed cast aborts the whole operation."""
    target_types = {
        name.lower(): as_type(data_type) for name, data_type in types.items()
    }

    def cast_columns(df: DataFrame) -> DataFrame:
        require_columns(df.columns, types, "the type change")
        fields = [
            StructField(
                field.name,
                target_types.get(name, field.dataType),
                metadata=field.metadata,
            )
            for name, field in fields_by_name(df.schema).items()
        ]
        return conform_to_schema(df, StructType(fields), may_round=True)

    Writer(table).rewrite(cast_columns)
    return table
