"""Incremental loads: delete the existing rows that a batch replaces, then insert the whole batch.

Batches are never deduplicated, and columns are matched by name. Cost scales with the size of the
change: an append reads no existing data, and only partitions with deleted rows are rewritten. If
the table is sharded on the key of a keyed load, only the batch is shuffled.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.columns import Names, as_tuple, quoted
from tablewright.errors import ConstraintViolationError, SchemaMismatchError
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey, DeleteStrategy
from tablewright.operators.schema_change import OnSchemaChange
from tablewright.quality.contracts import Contract
from tablewright.schemas import conform_to_schema
from tablewright.skew import skew_semi_join
from tablewright.sources.deliveries import filter_after_batch, iter_batches
from tablewright.warehouse import Layout, Notes, Relation, Transform, Writer
from tablewright.warehouse.shards import read_shards

logger = logging.getLogger(__name__)

IncrementalModel = Callable[[DataFrame | None], DataFrame]

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for loading batches into a table. Defaults to appending.

    Attributes:
        replacing: Selects the existing rows to replace: ``DeleteByKey`` or ``DeleteBySlice``.
        on_schema_change: The policy to apply when the batch and table schemas differ.
        contract: Enforced on every batch. The first batch stores it with the table, and it
            replaces any existing contract. A stored contract still applies if this is omitted.
        layout: The layout to use when the first batch creates the table.
    """

    replacing: DeleteStrategy | None = None
    on_schema_change: OnSchemaChange | str = OnSchemaChange.IGNORE
    contract: Contract | None = None
    layout: Layout | None = None

    def result(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the rows that result from loading ``batch_df`` into ``existing_df``."""
        conformed_df = self.conformed(batch_df, existing_df.schema)
        return self.kept(existing_df, conformed_df).union(conformed_df)

    def conformed(self, batch_df: DataFrame, table_schema: StructType) -> DataFrame:
        """Conform ``batch_df`` to the schema that the table will have after the load."""
        policy = OnSchemaChange(self.on_schema_change)
        return conform_to_schema(
            batch_df, policy.schema_after(table_schema, batch_df.schema)
        )

    def kept(self, existing_df: DataFrame, conformed_df: DataFrame) -> DataFrame:
        """Return the existing rows to retain. Only the ``SYNC`` policy may round their values."""
        sync_types = self.on_schema_change == OnSchemaChange.SYNC
        existing_df = conform_to_schema(
            existing_df, conformed_df.schema, may_round=sync_types
        )
        return (
            self.replacing.kept(existing_df, conformed_df)
            if self.replacing
            else existing_df
        )


APPEND = LoadConfig()


def load_batch(
    table: Relation,
    batch_df: DataFrame,
    config: LoadConfig = APPEND,
    batch_id: str | None = None,
) -> Relation:
    """Load one batch atomically, creating the table if needed.

    The load is skipped if ``batch_id`` matches the last loaded batch. This makes retries
    idempotent, even for appends, when the outcome of the previous attempt is unknown.

    A keyed or validated load evaluates ``batch_df`` more than once. If it is expensive or
    non-deterministic, ``materialize`` it first.
    """
    writer = Writer(table)
    if batch_id is None:
        load_with(writer, batch_df, config)
    elif batch_id != writer.note(_LAST_BATCH):
        load_with(writer, batch_df, config, {_LAST_BATCH: batch_id})
    return table


def load_with(
    writer: Writer, batch_df: DataFrame, config: LoadConfig, notes: Notes | None = None
) -> None:
    """Load one batch using an existing writer, committing any ``notes`` along with it."""
    if config.replacing:
        config.replacing.check(batch_df.columns)
    if writer.stored is None or writer.stored.kind == "view":
        writer.replace(batch_df, config.layout, notes, config.contract)
        return
    contract = writer.stored.contract and (config.contract or writer.stored.contract)
    if config.contract:
        batch_df = config.contract.conform(batch_df)
        if not contract:
            config.contract.require_filled(batch_df)
    conformed_df = config.conformed(batch_df, writer.relation.read().schema)
    if (
        config.replacing
        or contract != writer.stored.contract
        or not writer.patch(conformed_df, [], notes)
    ):
        find_partitions = config.replacing and (
            lambda: config.replacing.partitions(writer, conformed_df)
        )
        writer.rewrite(
            lambda df: config.kept(df, conformed_df),
            find_partitions,
            notes,
            conformed_df,
            contract,
        )


def load_valid_batches(
    table: Relation, batches: Iterable[DataFrame], config: LoadConfig
) -> Relation:
    """Load batches in order, logging and skipping any that fail schema or constraint checks."""
    for batch_number, batch_df in enumerate(batches, start=1):
        try:
            load_batch(table, batch_df, config)
        except (SchemaMismatchError, ConstraintViolationError) as error:
            logger.warning("%s refused batch %d: %s", table, batch_number, error)
    return table


def load_pending_batches(
    table: Relation, df: DataFrame, batch_column: str, config: LoadConfig
) -> Relation:
    """Load ``df`` as one batch per value of ``batch_column``, in ascending order.

    Resumes after the last loaded batch, whether or not ``df`` still contains it.
    """
    if (last_batch_id := Writer(table).note(_LAST_BATCH)) is not None:
        df = filter_after_batch(df, batch_column, last_batch_id)
    for batch_id, batch_df in iter_batches(
        df, batch_column, at_least_one=not table.exists()
    ):
        load_batch(table, batch_df, config, None if batch_id is None else str(batch_id))
    return table


def run_incremental(
    table: Relation,
    model: IncrementalModel,
    config: LoadConfig = APPEND,
    full_refresh: bool = False,
) -> Relation:
    """Run an incremental model, which uses its target table to decide which rows to load.

    The model receives the existing rows, or ``None`` if it must return the full dataset: on the
    first run, and on a full refresh, which replaces the table's rows and schema.
    """
    writer = Writer(table)
    if full_refresh or writer.stored is None or writer.stored.kind == "view":
        df = model(None)
        if config.replacing:
            config.replacing.check(df.columns)
        writer.replace(df, config.layout, contract=config.contract)
    else:
        load_with(writer, model(table.read()), config)
    return table


def load_with_summary(
    table: Relation,
    batch_df: DataFrame,
    config: LoadConfig,
    summary: Relation,
    group_by: Names,
    summarize: Transform,
    summary_layout: Layout | None = None,
) -> Relation:
    """Load a batch and recompute ``summary`` only for groups with inserted or deleted rows.

    ``summarize`` aggregates the table by ``group_by``; rows with a null group key are excluded.
    The affected keys are saved to a companion table before the load, because the groups of deleted
    rows cannot be recovered afterwards. A rerun after an interruption processes any pending keys.
    """
    group_by = list(as_tuple(group_by))
    group_columns = [quoted(name) for name in group_by]
    writer = Writer(table)
    stale_groups = summary.companion("stale")
    if writer.stored is None or Writer(summary).stored is None:
        load_with(writer, batch_df, config)
        return build_table(
            summary,
            summarize(table.read().dropna(subset=group_columns)),
            summary_layout,
        )
    affected_keys_df = batch_df.select(group_columns)
    if config.replacing:
        for shard_df in read_shards(table, writer.stored):
            affected_keys_df = affected_keys_df.union(
                config.replacing.removed(shard_df, batch_df).select(group_columns)
            )
    load_batch(stale_groups, affected_keys_df.distinct())
    load_with(writer, batch_df, config)
    recomputed_df = summarize(
        skew_semi_join(table.read(), stale_groups.read(), group_by)
    )
    load_batch(
        summary,
        recomputed_df,
        LoadConfig(DeleteByKey(group_by, keys=stale_groups.read())),
    )
    stale_groups.drop()
    return summary
