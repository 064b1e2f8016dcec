"""Replace a subset of a table's files with staged files, with support for rollback."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.layout import PARTITION_COLUMN
from tablewright.warehouse.relation import RelationMetadata, Notes, Relation

_MANIFEST_FILE = "_patch.json"


@dataclass(frozen=True)
class Patch:
    """Staged changes to a target table, saved as a manifest in the staging table's directory.

    Attributes:
        leaving: Replaced partition directories, which are moved to the staging directory as backup.
        entering: Staged files and directories that are then moved into the table's directory.
        old_notes: Previous values of the changed table properties; ``None`` if previously unset.
    """

    leaving: list[str]
    entering: list[str]
    old_notes: dict[str, str | None]

    @classmethod
    def record(
        cls,
        fs: FileSystemClient,
        staging_dir: str,
        metadata: RelationMetadata,
        replaced_partitions: Sequence[int],
        properties: Notes,
    ) -> Patch:
        """Plan the file swap and write the manifest before any files are moved."""
        existing = (
            set(fs.names(metadata.location)) if metadata.layout.partitioning else set()
        )
        to_remove = existing & {
            f"{PARTITION_COLUMN}={number}" for number in replaced_partitions
        }
        to_add = []
        for name in fs.data_names(staging_dir):
            if name in existing and name not in to_remove:
                to_add += [
                    f"{name}/{file}" for file in fs.data_names(f"{staging_dir}/{name}")
                ]
            else:
                to_add.append(name)
        patch = cls(
            sorted(to_remove),
            to_add,
            {name: metadata.notes.get(name) for name in properties},
        )
        fs.write_text(f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(vars(patch)))
        return patch

    @classmethod
    def recorded(cls, fs: FileSystemClient, staging_dir: str) -> Patch:
        return cls(**json.loads(fs.read_text(f"{staging_dir}/{_MANIFEST_FILE}")))

    def apply(
        self,
        table: Relation,
        folder: str,
        staging_dir: str,
        new_columns: StructType,
        properties: Notes,
    ) -> None:
        """Swap in the staged files, then add ``new_columns`` and set the table ``properties``."""
        fs = FileSystemClient(table.spark, folder)
        for source, destination in self._moves(folder, staging_dir):
            fs.move(source, destination)
        self._announce(table, fs, folder)
        table.extend(new_columns, properties)

    def undo(self, table: Relation, folder: str, staging_dir: str) -> None:
        """Roll back a fully or partially applied patch.

        This is idempotent. Added columns remain in the schema and contain only nulls.
        """
        fs = FileSystemClient(table.spark, folder)
        for source, destination in reversed(self._moves(folder, staging_dir)):
            if not fs.exists(source):
                fs.move(destination, source)
        self._announce(table, fs, folder)
        table.extend(StructType(), self.old_notes)

    def _moves(self, folder: str, staging_dir: str) -> list[tuple[str, str]]:
        backup_moves = [
            (f"{folder}/{name}", f"{staging_dir}/_old-{i}")
            for i, name in enumerate(self.leaving)
        ]
        return backup_moves + [
            (f"{staging_dir}/{name}", f"{folder}/{name}") for name in self.entering
        ]

    def _announce(self, table: Relation, fs: FileSystemClient, folder: str) -> None:
        """Sync the catalog entries of the affected partitions with the file system."""
        prefix = f"{PARTITION_COLUMN}="
        affected = {
            n
            for n in self.leaving + self.entering
            if n.startswith(prefix) and "/" not in n
        }
        existing = affected.intersection(fs.names(folder)) if affected else affected
        if existing:
            table.alter(
                "ADD IF NOT EXISTS " + " ".join(f"PARTITION ({p})" for p in existing)
            )
        if missing := affected - existing:
            table.alter(
                "DROP IF EXISTS " + ", ".join(f"PARTITION ({p})" for p in missing)
            )
        table.spark.catalog.refreshTable(str(table))
