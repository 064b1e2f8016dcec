"""Schema evolution for loads whose incoming schema differs from the table's."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql.types import StructType

from tablewright.errors import SchemaMismatchError
from tablewright.schemas import compare_schemas, fields_by_name, merge_schemas


class OnSchemaChange(StrEnum):
    """Schema change policies. None of them backfills new columns in existing rows.

    Attributes:
        IGNORE: Keep the table's columns and drop new ones. Raise an error on a missing column.
        FAIL: Raise an error on any added column, missing column or type change.
        APPEND: Add new columns, keep removed ones, and widen types to hold old and new values.
        SYNC: Add, drop and cast columns to match the model's schema.
    """

    IGNORE = "ignore"
    FAIL = "fail"
    APPEND = "append_new_columns"
    SYNC = "sync_all_columns"

    def schema_after(
        self, table_schema: StructType, batch_schema: StructType
    ) -> StructType:
        """Return the table's schema after loading a batch with ``batch_schema``."""
        diff = compare_schemas(table_schema, batch_schema)
        if not any(diff):
            return table_schema
        if self is OnSchemaChange.APPEND:
            return merge_schemas(table_schema, batch_schema)
        if self is OnSchemaChange.SYNC:
            batch_fields = fields_by_name(batch_schema)
            ordered_fields = fields_by_name(table_schema) | batch_fields
            return StructType(
                [
                    field
                    for name, field in ordered_fields.items()
                    if name in batch_fields
                ]
            )
        if self is OnSchemaChange.FAIL or diff.missing:
            raise SchemaMismatchError(*diff)
        return table_schema
