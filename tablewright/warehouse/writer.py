"""The write-audit-publish protocol used for all table writes.

Parquet tables have no transactions, so rows are first written to a staging table. Publishing then
backs up the old files, moves the new ones in, and deletes the backup last. If any step fails, the
write is rolled back before the error is raised. If the process crashes, ``Relation.read`` raises
an error until the next ``Writer`` on the table has rolled the write back.

Concurrent writers to a table are not supported. Direct SQL queries that run during the renames can
fail or miss the data that is being swapped.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.columns import quoted, sql_string
from tablewright.errors import InvalidTargetError
from tablewright.quality.contracts import Contract
from tablewright.quality.keys import require_unique
from tablewright.schemas import compare_schemas
from tablewright.session import unique_name
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.layout import PARTITION_COLUMN, Layout, estimate_shard_count
from tablewright.warehouse.patch import Patch
from tablewright.warehouse.relation import (
    CONTRACT_NOTE,
    LAYOUT_NOTE,
    PUBLISHING,
    Notes,
    Relation,
    build_tblproperties_clause,
)
from tablewright.warehouse.shards import read_shards

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]


class RowCounts(NamedTuple):
    """The number of rows deleted and inserted by a write."""

    deleted: int
    inserted: int


class Writer:
    """Performs a single write to a relation. Any interrupted write is rolled back on creation.

    Attributes:
        stored: The relation's metadata before the write, or ``None`` if it doesn't exist.
        counts: The ``RowCounts`` observed during the write, if ``count_rows`` is set.
    """

    def __init__(self, relation: Relation, count_rows: bool = False):
        self.relation, self.counts = relation, None
        self._spark = relation.spark
        self._written = Observation() if count_rows else None
        self._recover()
        self.stored = relation.describe()
        self._sizes = self._partition_sizes() if count_rows and self.stored else {}

    @property
    def stored_rows(self) -> int:
        """The relation's row count before the write. Requires ``count_rows``."""
        return sum(self._sizes.values())

    def note(self, name: str) -> str | None:
        """Return a custom table property committed by an earlier write, or ``None``."""
        return self.stored.notes.get(name) if self.stored else None

    def require_table(self) -> None:
        """Raise ``InvalidTargetError`` if the relation is missing or is a view."""
        if self.stored is None or self.stored.kind != "table":
            actual = "a view" if self.stored else "missing"
            raise InvalidTargetError(
                f"{self.relation} must be a table, but it is {actual}"
            )

    def replace(
        self,
        df: DataFrame,
        layout: Layout | None = None,
        notes: Notes | None = None,
        contract: Contract | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Publish ``df`` as a new table, replacing any existing table or view.

        ``df`` may read from the old table. The ``contract`` is persisted and also enforced on
        later writes. ``kept`` holds existing rows to retain in the new table.
        """
        layout = layout or Layout()
        staging = self._stage(df, kept, layout, contract, notes or {})
        for columns in layout.unique_indexes():
            require_unique(staging.read(), columns, allow_nulls=True)
        self._count(replaced_rows=self.stored_rows)
        self._take_over_name(lambda: staging.rename(self.relation))

    def replace_with_view(self, query: str) -> None:
        """Publish a SQL query as a view, replacing any existing table or view."""
        statement = f"CREATE OR REPLACE VIEW {self.relation} AS {query}"
        if self.stored and self.stored.kind == "table":
            self._take_over_name(lambda: self._spark.sql(statement))
        else:
            self._spark.sql(statement)

    def rewrite(
        self,
        change: Transform,
        touched: Callable[[], Sequence[int]] | None = None,
        notes: Notes | None = None,
        added: DataFrame | None = None,
        contract: Contract | None = None,
    ) -> None:
        """Rewrite the table by applying ``change``, preserving its layout, contract and notes.

        For a partitioned table, ``touched`` returns the partitions whose existing rows are
        affected. Only these are passed to ``change``, which may add rows to any partition.
        Dropping a column, changing its type or passing a new ``contract`` forces a full rewrite;
        adding columns does not.

        If ``added`` is given, its rows are inserted and ``change`` must be a row-level filter that
        selects the existing rows to retain. In a sharded table, the retained rows are written by
        the tasks that read them, without a shuffle.
        """
        self.require_table()
        layout = self.stored.layout
        contract = contract or self.stored.contract

        def apply_change(
            partitions: Sequence[int] | None,
        ) -> tuple[DataFrame, DataFrame | None]:
            if added is None:
                return change(self.relation.read(partitions)), None
            splits = read_shards(self.relation, self.stored, partitions)
            return added, reduce(DataFrame.union, map(change, splits))

        if touched and layout.partitioning and contract == self.stored.contract:
            df, kept = apply_change(partitions := touched())
            if self.patch(df, partitions, notes, kept):
                return
        df, kept = apply_change(None)
        self.replace(df, layout, {**self.stored.notes, **(notes or {})}, contract, kept)

    def patch(
        self,
        df: DataFrame,
        partitions: Sequence[int],
        notes: Notes | None = None,
        kept: DataFrame | None = None,
    ) -> bool:
        """Overwrite ``partitions`` with ``kept`` and append ``df``, leaving other files untouched.

        The table must have been created by this library, and ``df`` must match its columns and
        types, optionally followed by new columns. Otherwise, return ``False`` without writing.
        """
        schema = self.relation.read().schema
        layout = self.stored.layout
        notes = notes or {}
        extends_schema = (
            df.columns[: len(schema)] == schema.names
            and not compare_schemas(schema, df.schema).retyped
        )
        if self.stored.is_foreign or not extends_schema:
            return False
        staging = self._stage(df, kept, layout, self.stored.contract, {})
        for columns in layout.unique_indexes():
            require_unique(
                self._rows_after(staging, partitions), columns, allow_nulls=True
            )
        self._count(
            replaced_rows=sum(self._sizes.get(partition, 0) for partition in partitions)
        )
        new_columns = layout.collated(
            StructType(df.schema.fields[len(schema) :])
        ).toNullable()
        self._exchange_files(staging, partitions, new_columns, notes)
        logger.info(
            "patched %s, replacing %d partitions", self.relation, len(partitions)
        )
        return True

    def partitions_with(
        self, filter_fn: Transform, candidates: Sequence[int] | None = None
    ) -> list[int]:
        """Return the partitions that contain at least one row matching ``filter_fn``."""
        splits = read_shards(self.relation, self.stored, candidates, numbered=True)
        ids_df = (
            reduce(DataFrame.union, map(filter_fn, splits))
            .select(PARTITION_COLUMN)
            .distinct()
        )
        return sorted(row[0] for row in ids_df.collect())

    def _stage(
        self,
        df: DataFrame,
        kept: DataFrame | None,
        layout: Layout,
        contract: Contract | None,
        notes: Notes,
    ) -> Relation:
        if layout.shard_key and not layout.shards:
            layout = dataclasses.replace(
                layout, shards=estimate_shard_count(self._spark)
            )
        notes = {**notes, LAYOUT_NOTE: layout.to_json()}
        if contract:
            df = contract.conform(df)
            kept = kept and contract.conform(kept)
            notes[CONTRACT_NOTE] = contract.to_json()
        staging = self.relation.companion(unique_name("staged"))
        self._spark.sql(
            f"CREATE TABLE {staging} {layout.definition(df)} {build_tblproperties_clause(notes)}"
        )
        staging.save_definition()
        self._arranged(df, kept, layout).write.insertInto(str(staging))
        if contract:
            contract.require_filled(staging.read())
        return staging

    def _arranged(
        self, df: DataFrame, kept: DataFrame | None, layout: Layout
    ) -> DataFrame:
        if not self._written:
            return layout.arrange(df, kept)
        is_new_col = unique_name("is_new")
        flagged_df = layout.arrange(
            df.withColumn(is_new_col, F.lit(True)),
            kept and kept.withColumn(is_new_col, F.lit(False)),
        )
        metrics = F.count_if(is_new_col).alias("new"), F.count_if(
            ~F.col(is_new_col)
        ).alias("kept")
        return flagged_df.observe(self._written, *metrics).drop(is_new_col)

    def _partition_sizes(self) -> dict[int | None, int]:
        partition = (
            F.col(PARTITION_COLUMN) if self.stored.layout.partitioning else F.lit(None)
        )
        return dict(self.relation.read_numbered().groupBy(partition).count().collect())

    def _count(self, replaced_rows: int) -> None:
        if self._written:
            metrics = self._written.get
            self.counts = RowCounts(replaced_rows - metrics["kept"], metrics["new"])

    def _rows_after(
        self, staging: Relation, replaced_partitions: Sequence[int]
    ) -> DataFrame:
        retained_df = self.relation.read_numbered()
        if replaced_partitions:
            retained_df = retained_df.filter(
                ~F.col(PARTITION_COLUMN).isin(*replaced_partitions)
            )
        return retained_df.unionByName(staging.read(), allowMissingColumns=True)

    def _take_over_name(self, publish: Callable[[], object]) -> None:
        backup = self.relation.companion(unique_name("retired"))
        if self.stored:
            self.relation.rename(backup)
        try:
            publish()
        finally:
            if self.stored:
                self._settle_retired(backup)
        logger.info("published %s", self.relation)

    def _settle_retired(self, backup: Relation) -> None:
        if self.relation.exists():
            self._discard(backup)
        else:
            backup.rename(self.relation)

    def _exchange_files(
        self,
        staging: Relation,
        partitions: Sequence[int],
        new_columns: StructType,
        notes: Notes,
    ) -> None:
        """Swap in the staged files. Renaming away the ``PUBLISHING`` marker commits the patch."""
        publishing = self.relation.companion(PUBLISHING)
        location = self.stored.location
        fs = FileSystemClient(self._spark, location)
        patch = Patch.record(
            fs, staging.describe().location, self.stored, partitions, notes
        )
        try:
            staging.rename(publishing)
            patch.apply(
                self.relation,
                location,
                publishing.describe().location,
                new_columns,
                notes,
            )
            publishing.rename(staging)
        except Exception:
            self._recover()
            raise
        self._discard(staging)

    def _take_back(self, publishing: Relation) -> None:
        staging_dir = publishing.describe().location
        staging_role = unique_name("staged")
        if metadata := self.relation.describe():
            patch = Patch.recorded(
                FileSystemClient(self._spark, staging_dir), staging_dir
            )
            patch.undo(self.relation, metadata.location, staging_dir)
        publishing.rename(self.relation.companion(staging_role))
        self._discard(self.relation.companion(staging_role))

    def _discard(self, aux_table: Relation) -> None:
        """Drop an auxiliary table. Errors are only logged, as the write's outcome is final."""
        try:
            aux_table.drop()
        except Exception:
            logger.exception("%s is left for the next change to drop", aux_table)

    def _recover(self) -> None:
        database = quoted(self.relation.database)
        prefix = self.relation.companion("").name
        tables_df = self._spark.sql(
            f"SHOW TABLES IN {database} LIKE {sql_string(prefix + '*')}"
        )
        recovery_handlers = {
            PUBLISHING: self._take_back,
            "retired": self._settle_retired,
            "staged": self._discard,
        }
        for role in sorted(
            row.tableName.removeprefix(prefix) for row in tables_df.collect()
        ):
            if handler := recovery_handlers.get(role.partition("_")[0]):
                logger.warning("settling an unfinished change to %s", self.relation)
                handler(self.relation.companion(role))
