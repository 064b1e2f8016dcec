"""Register external tables for data written by other systems."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql.types import StructType

from tablewright.columns import quoted_list, sql_string
from tablewright.errors import InvalidTargetError
from tablewright.warehouse import Relation
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.relation import build_tblproperties_clause

_PARTITIONED_BY_PROPERTY = "source_partitioned_by"


def register_source(source: Relation, path: str, schema: str | None = None) -> Relation:
    """Register existing Parquet files as an external table that views and tests can reference.

    No data is copied, and dropping the table does not delete the files. ``schema`` is a DDL string;
    if omitted, it is inferred from the files. Directories named ``column=value`` are partitions,
    and partition columns come last. Registering again picks up files and partitions that have
    since been added or removed.
    """
    spark = source.spark
    fs = FileSystemClient(source.spark, path)
    location = fs.absolute(path)
    partition_columns = _discover_partition_columns(fs, location)
    partitioned_by = f"({quoted_list(partition_columns)})"
    metadata = source.describe()
    if metadata and metadata.location != location:
        raise InvalidTargetError(
            f"{source} exists already, and does not lie at {location}"
        )
    if (
        metadata
        and metadata.notes.get(_PARTITIONED_BY_PROPERTY, partitioned_by)
        != partitioned_by
    ):
        # Partitioning changed: the first partition was added or the last one was removed.
        schema = schema or source.read().schema.toDDL()
        source.drop()
    if not source.exists():
        reader = spark.read.schema(StructType.fromDDL(schema)) if schema else spark.read
        clauses = [
            f"({reader.parquet(location).schema.toDDL()}) USING parquet",
            f"PARTITIONED BY {partitioned_by}" if partition_columns else "",
            f"LOCATION {sql_string(location)} {build_tblproperties_clause({_PARTITIONED_BY_PROPERTY: partitioned_by})}",
        ]
        spark.sql(f"CREATE TABLE {source} {' '.join(clauses)}")
    if partition_columns:
        spark.sql(f"REPAIR TABLE {source} SYNC PARTITIONS")
    spark.catalog.refreshTable(str(source))
    return source


def _discover_partition_columns(fs: FileSystemClient, folder: str) -> list[str]:
    """Infer partition columns from the ``column=value`` path of the first partition."""
    for name in fs.data_names(folder):
        if "=" in name and fs.is_folder(f"{folder}/{name}"):
            return [
                unquote(name.partition("=")[0]),
                *_discover_partition_columns(fs, f"{folder}/{name}"),
            ]
    return []
