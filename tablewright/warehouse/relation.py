"""A catalog identifier that refers to a table or view, which may not exist yet."""

from __future__ import annotations

import json
import time
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.columns import quoted, sql_string
from tablewright.errors import IncompleteCommitError
from tablewright.periods import TimeSelection
from tablewright.quality.contracts import Contract
from tablewright.quality.keys import Key
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.layout import NULL_PARTITION, PARTITION_COLUMN, Layout

Notes = Mapping[str, str]

LAYOUT_NOTE, CONTRACT_NOTE = "layout", "contract"
DEFINITION_PREFIX = "_definition-"
# Role suffix of a staging table while its files are being swapped into the target table.
PUBLISHING = "publishing"

_PROPERTY_PREFIX = "tablewright."


def build_tblproperties_clause(notes: Notes) -> str:
    """Build the ``TBLPROPERTIES`` clause that stores ``notes`` as table properties.

    Values are hex-encoded because Spark redacts properties that contain words such as
    ``url`` or ``token``, which are common in column names.
    """
    assignments = [
        f"{sql_string(_PROPERTY_PREFIX + name)} = {sql_string(value.encode().hex())}"
        for name, value in notes.items()
    ]
    return f"TBLPROPERTIES ({', '.join(assignments)})"


@dataclass(frozen=True)
class RelationMetadata:
    """Catalog metadata for a relation.

    ``notes`` are custom table properties that jobs commit with their data, such as backfill
    progress. ``is_foreign`` marks a table created outside this library, in its own format.
    """

    kind: str
    location: str | None
    layout: Layout
    contract: Contract | None
    notes: dict[str, str]
    is_foreign: bool

    @property
    def keys(self) -> list[Key]:
        """The declared primary and unique keys. The contract takes precedence over the layout."""
        key_columns = {
            name: getattr(self.contract, name, ()) or getattr(self.layout, name)
            for name in ("primary_key", "unique_key")
        }
        return [
            Key(name, key, name == "primary_key")
            for name, key in key_columns.items()
            if key
        ]


@dataclass(frozen=True)
class Relation:
    """A reference to ``database.name`` in the catalog. ``str()`` gives the quoted SQL identifier.

    If ``saves_definition`` is set, the table's DDL is saved in its directory so that
    ``Database.open`` can restore the table in a session without a metastore.
    """

    spark: SparkSession = field(repr=False, compare=False)
    database: str
    name: str
    saves_definition: bool = field(default=False, repr=False, compare=False)

    def __str__(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    def companion(self, role: str) -> Relation:
        """Return a reference to this relation's auxiliary table for ``role``."""
        return replace(self, name=f"{self.name}__tw_{role}")

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def kind(self) -> str:
        """Return ``table`` or ``view``. The relation must exist."""
        return (
            "view"
            if self.spark.catalog.getTable(str(self)).tableType == "VIEW"
            else "table"
        )

    def describe(self) -> RelationMetadata | None:
        """Return the catalog metadata, or ``None`` if the relation does not exist."""
        if not self.exists():
            return None
        entry = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self} AS JSON").collect()[0][0]
        )
        notes = {
            name.removeprefix(_PROPERTY_PREFIX): bytes.fromhex(value).decode()
            for name, value in entry.get("table_properties", {}).items()
            if name.startswith(_PROPERTY_PREFIX)
        }
        layout_json = notes.pop(LAYOUT_NOTE, None)
        contract_json = notes.pop(CONTRACT_NOTE, None)
        return RelationMetadata(
            kind="view" if entry["type"] == "VIEW" else "table",
            location=entry.get("location"),
            layout=Layout.from_json(layout_json) if layout_json else Layout(),
            contract=Contract.from_json(contract_json) if contract_json else None,
            notes=notes,
            is_foreign=layout_json is None,
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        return self.read_numbered(partitions).drop(PARTITION_COLUMN)

    def read_numbered(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Like ``read``, but include the partition ID column if the table is partitioned."""
        if self.companion(PUBLISHING).exists():
            raise IncompleteCommitError(
                f"{self} is half changed; if its job has died, run it again"
            )
        df = self.spark.table(str(self))
        if partitions is None:
            return df
        id_list = ", ".join(map(str, partitions))
        return df.filter(f"{PARTITION_COLUMN} IN ({id_list})" if id_list else "false")

    def read_times(self, event_time: str, times: TimeSelection) -> DataFrame:
        """Read the rows whose event time is in ``times``, pruning partitions where possible."""
        return self.read(self.partitions_in(event_time, times)).filter(
            times.contains(event_time)
        )

    def partitions_in(self, event_time: str, times: TimeSelection) -> list[int] | None:
        """Return the partitions that overlap ``times``, or ``None`` if pruning does not apply.

        Pruning requires a table partitioned by ``event_time`` and a bounded time selection.
        """
        metadata = self.describe()
        partitioning = metadata.layout.partitioning if metadata else None
        if (
            partitioning is None
            or not partitioning.follows(event_time)
            or times.is_unbounded
        ):
            return None
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self}").collect()
        ids = {
            int(row[0].removeprefix(f"{PARTITION_COLUMN}=")) for row in partition_rows
        }
        return times.overlapping(sorted(ids - {NULL_PARTITION}), partitioning.period)

    def size(self) -> int:
        """Return the total size of the table's files in bytes."""
        location = self.describe().location
        return FileSystemClient(self.spark, location).size(location)

    def rename(self, target: Relation) -> None:
        """Rename the table or view within its database."""
        meta = self.describe()
        self.spark.sql(f"ALTER {meta.kind} {self} RENAME TO {target}")
        if (
            meta.layout.partitioning
            and quote(meta.location, safe="/:@=") != meta.location
        ):
            # Spark's built-in catalog loses track of partitions whose path needs escaping.
            self.spark.sql(f"REPAIR TABLE {target} SYNC PARTITIONS")

    def alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} {clause}")

    def extend(self, columns: StructType, notes: Mapping[str, str | None]) -> None:
        """Set ``notes`` as table properties, unset any that are ``None``, and append columns."""
        if to_set := {
            name: value for name, value in notes.items() if value is not None
        }:
            self.alter(f"SET {build_tblproperties_clause(to_set)}")
        if to_unset := [
            sql_string(_PROPERTY_PREFIX + key) for key in notes.keys() - to_set.keys()
        ]:
            self.alter(f"UNSET TBLPROPERTIES IF EXISTS ({', '.join(to_unset)})")
        if len(columns):
            self.alter(f"ADD COLUMNS ({columns.toDDL()})")
        if len(columns) or notes:
            self.save_definition()

    def drop(self) -> None:
        """Drop the table or view if it exists."""
        if self.exists():
            self.spark.sql(f"DROP {self.kind()} {self}")

    def save_definition(self) -> None:
        """Write the table's current DDL to its directory if ``saves_definition`` is set."""
        if self.saves_definition:
            ddl = self.spark.sql(f"SHOW CREATE TABLE {self}").collect()[0][0]
            location = self.describe().location
            path = f"{location}/{DEFINITION_PREFIX}{time.time_ns()}.sql"
            FileSystemClient(self.spark, location).write_text(
                path, ddl[ddl.index("(") :]
            )
