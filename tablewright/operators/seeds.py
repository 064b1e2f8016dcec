"""Load CSV files into tables. The three loaders differ in how they handle a malformed record.

``load_seed`` fails the whole load, ``load_valid_files`` skips the record's file, and
``load_valid_records`` rejects only the record. Each overwrites the table's existing rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.columns import quoted, require_columns
from tablewright.errors import SchemaMismatchError
from tablewright.functions.casts import as_type
from tablewright.operators.build import build_table
from tablewright.schemas import compare_schemas, conform_to_schema
from tablewright.session import materialize, create_report_df, run_concurrently
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.csv_types import InferredColumn, infer_types, parse_field
from tablewright.warehouse import Relation, Writer

ColumnTypes = Mapping[str, DataType | str]

_IS_RECORD = "line_no > 1 AND line != ''"


def load_seed(
    table: Relation,
    files: CsvFiles,
    column_types: ColumnTypes | None = None,
    full_refresh: bool = False,
) -> Relation:
    """Load CSV files, failing on any malformed record. Views on the table remain valid.

    An existing table keeps its schema and layout. For a new table or a ``full_refresh``, column
    names come from the header, and types not declared in ``column_types`` are inferred.
    The load fails if a cast would round or truncate a value, or fill in missing parts of it.
    """
    raw_df = files.records(table.spark)
    writer = Writer(table)
    if writer.stored and writer.stored.kind == "table" and not full_refresh:
        added, missing, _ = compare_schemas(table.read().schema, raw_df.schema)
        if added or missing:
            raise SchemaMismatchError(added, missing, [])
        writer.rewrite(
            lambda existing_df: conform_to_schema(raw_df, existing_df.schema)
        )
        return table
    types = _resolve_declared_types(raw_df.columns, column_types)
    inferred = infer_types(
        raw_df.select([quoted(n) for n in raw_df.columns if n not in types])
    )
    types |= {column.name: column.data_type for column in inferred}
    writer.replace(
        conform_to_schema(
            raw_df, StructType([StructField(n, types[n]) for n in raw_df.columns])
        )
    )
    return table


def load_valid_records(
    table: Relation,
    files: CsvFiles,
    columns: Sequence[str] | int,
    column_types: ColumnTypes | None = None,
    quarantine: Relation | None = None,
    null_bad_values: bool = False,
) -> list[InferredColumn]:
    """Load the valid records and return the type inference results for undeclared columns.

    Args:
        columns: The column names, or the column count to take the names from the header.
        column_types: Declared types, which override inference.
        quarantine: Receives rejected records as ``file_name``, ``line_no``, ``line``, ``problem``.
        null_bad_values: Replace values that don't parse as their declared type with null instead
            of rejecting the record.
    """
    files.require_readable(table.spark)
    with files.lines(table.spark) as lines_df:
        names = (
            _infer_header_names(lines_df, columns)
            if isinstance(columns, int)
            else list(columns)
        )
        raw_fields = _extract_fields(names)
        declared_types = _resolve_declared_types(names, column_types)
        records_df = lines_df.filter(_IS_RECORD)
        has_expected_width = F.size("fields") == len(names)

        undeclared = [
            field.alias(name)
            for name, field in raw_fields.items()
            if name not in declared_types
        ]
        inferred = infer_types(records_df.filter(has_expected_width).select(undeclared))
        parsed_fields = {
            column.name: raw_fields[column.name].cast(column.data_type)
            for column in inferred
        }
        parsed_fields |= {
            name: parse_field(raw_fields[name], declared_types[name])
            for name in declared_types
        }

        error = F.when(~has_expected_width, f"does not have {len(names)} fields")
        for name in [] if null_bad_values else declared_types:
            parse_failed = raw_fields[name].isNotNull() & parsed_fields[name].isNull()
            error = error.when(
                parse_failed, f"{name} is no {declared_types[name].simpleString()}"
            )

        valid_df = records_df.filter(error.isNull()).select(
            [parsed_fields[name].alias(name) for name in names]
        )
        rejected_df = (
            records_df.withColumn("problem", error)
            .filter("problem IS NOT NULL")
            .drop("fields")
        )
        outputs = (
            {table: valid_df, quarantine: rejected_df}
            if quarantine
            else {table: valid_df}
        )
        run_concurrently(
            table.spark, [partial(build_table, *output) for output in outputs.items()]
        )
    return inferred


def load_valid_files(
    table: Relation, files: CsvFiles, columns: Sequence[str]
) -> DataFrame:
    """Load, as strings, the files whose header and field counts exactly match ``columns``.

    Returns one row per file: ``file_name``, ``status`` (``loaded``, ``bad_header``,
    ``bad_record``, or ``bad_name`` if Spark treats the file as hidden), ``rows_loaded`` and
    ``first_bad_line``. Empty files are reported as ``bad_header``.
    """
    with files.lines(table.spark) as lines_df:
        report_df = materialize(
            _validate_files(lines_df, columns, files.delimiter), "csv_verdicts"
        )
        rejected_files_df = report_df.filter("status != 'loaded'")
        valid_df = lines_df.filter(_IS_RECORD).join(
            rejected_files_df, "file_name", "left_anti"
        )
        raw_fields = [
            field.alias(name) for name, field in _extract_fields(columns).items()
        ]
        build_table(table, valid_df.select(raw_fields))
    skipped_files = [
        (name, "bad_name", 0, None) if size else (name, "bad_header", 0, 1)
        for name, size in files.unread_files(table.spark).items()
    ]
    return report_df.union(
        create_report_df(
            table.spark, skipped_files, report_df.schema.toNullable().toDDL()
        )
    )


def _validate_files(
    lines_df: DataFrame, columns: Sequence[str], delimiter: str
) -> DataFrame:
    line_no = F.col("line_no")
    is_record = F.expr(_IS_RECORD)
    bad_header = (line_no == 1) & (F.col("line") != delimiter.join(columns))
    bad_record = is_record & (F.size("fields") != len(columns))
    first_bad_line = F.min(F.when(bad_header | bad_record, line_no))
    status = F.when(first_bad_line == 1, "bad_header").when(
        first_bad_line > 1, "bad_record"
    )
    return lines_df.groupBy("file_name").agg(
        status.otherwise("loaded").alias("status"),
        F.when(first_bad_line.isNull(), F.count_if(is_record))
        .otherwise(0)
        .alias("rows_loaded"),
        first_bad_line.alias("first_bad_line"),
    )


def _extract_fields(names: Sequence[str]) -> dict[str, Column]:
    return {name: F.get("fields", position) for position, name in enumerate(names)}


def _resolve_declared_types(
    names: Sequence[str], column_types: ColumnTypes | None
) -> dict[str, DataType]:
    """Return the declared types keyed by the file's column names, matched case-insensitively."""
    require_columns(names, column_types or {}, "the list of column types")
    declared_types = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }
    return {
        name: as_type(declared_types[name.lower()])
        for name in names
        if name.lower() in declared_types
    }


def _infer_header_names(lines_df: DataFrame, width: int) -> list[str]:
    """Return the most common valid header with ``width`` columns, or fall back to numbered names."""
    distinct_name_count = F.size(
        F.array_compact(F.array_distinct(F.transform("fields", F.lower)))
    )
    most_common = (
        lines_df.filter("line_no = 1")
        .filter((F.size("fields") == width) & (distinct_name_count == width))
        .groupBy("fields")
        .count()
        .orderBy(F.desc("count"), "fields")
        .first()
    )
    return (
        most_common.fields if most_common else [f"column_{n + 1}" for n in range(width)]
    )
