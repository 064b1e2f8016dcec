"""Manage a database in the Spark catalog and the directory that stores its tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tablewright.columns import quoted, sql_string
from tablewright.errors import ConfigError
from tablewright.session import new_scratch_path
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.relation import DEFINITION_PREFIX, Relation


@dataclass(frozen=True)
class Database:
    """An existing database. ``database["orders"]`` returns the relation with that name."""

    spark: SparkSession = field(repr=False, compare=False)
    name: str
    saves_definitions: bool = field(default=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str) -> Database:
        """Open the database ``name`` at ``location``, creating it if necessary.

        Without a metastore, catalog entries are lost when the session ends. In that case each
        table's DDL is saved in its directory, and reopening the location restores the tables.
        Views have no directory; they are recreated when their job runs.
        """
        fs = FileSystemClient(spark, location)
        location = fs.absolute(location)
        is_in_memory_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        database = cls(spark, name, saves_definitions=is_in_memory_catalog)
        if spark.catalog.databaseExists(quoted(name)):
            actual_location = unquote(
                spark.catalog.getDatabase(quoted(name)).locationUri
            )
            if actual_location.rstrip("/") != location:
                raise ConfigError(
                    f"database {name} lies at {actual_location}, not at {location}"
                )
        elif is_in_memory_catalog and (
            definitions := _read_latest_definitions(fs, location)
        ):
            database._restore(location, definitions)
        else:
            database._create(location)
        return database

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Database:
        """Create an empty, uniquely named database in the session's shared scratch directory."""
        location = new_scratch_path(spark, label)
        database = cls(spark, location.rpartition("/")[2])
        database._create(location)
        return database

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, label: str) -> Iterator[Database]:
        """Yield a scratch database, then drop it and its tables when the ``with`` block exits."""
        database = cls.scratch(spark, label)
        try:
            yield database
        finally:
            spark.sql(f"DROP DATABASE {quoted(database.name)} CASCADE")

    def __getitem__(self, name: str) -> Relation:
        return Relation(self.spark, self.name, name.lower(), self.saves_definitions)

    def relations(self) -> list[Relation]:
        """List all published tables and views, sorted by name."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        names = sorted(row.tableName for row in tables if not row.isTemporary)
        return [self[name] for name in names if "__tw_" not in name]

    def _create(self, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE {quoted(self.name)} LOCATION {sql_string(location)}"
        )

    def _restore(self, location: str, definitions: dict[str, str]) -> None:
        # Spark cannot create a managed table in a non-empty directory, so create each table
        # in an empty one and then point it at its existing data.
        self._create(f"{location}/_restoring")
        for name, definition in definitions.items():
            table = self[name]
            table_dir = f"{location}/{name}"
            self.spark.sql(f"CREATE TABLE {table} {definition}")
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(table_dir)}")
            if table.describe().layout.partitioning:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        self.spark.sql(
            f"ALTER DATABASE {quoted(self.name)} SET LOCATION {sql_string(location)}"
        )


def _read_latest_definitions(fs: FileSystemClient, location: str) -> dict[str, str]:
    """Read the latest saved DDL from each table directory.

    Directories without a DDL file are not managed by this library and are skipped.
    """
    definitions = {}
    for table in fs.names(location):
        names = fs.names(f"{location}/{table}")
        ddl_files = [
            n for n in names if n.startswith(DEFINITION_PREFIX) and n.endswith(".sql")
        ]
        if ddl_files:
            definitions[table] = fs.read_text(f"{location}/{table}/{ddl_files[-1]}")
    return definitions
