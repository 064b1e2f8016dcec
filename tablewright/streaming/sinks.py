"""Streaming sinks that apply each micro-batch to tables exactly once.

After a restart, Spark replays the uncommitted micro-batch. To keep writes idempotent, each table
records the last applied batch ID together with the data. The tables are the only state, so there
is no watermark and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.columns import Names, all_of, as_column, as_tuple, quoted
from tablewright.functions import period_start
from tablewright.history import Snapshot, snapshot_extracts
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import APPEND, LoadConfig, load_with
from tablewright.operators.microbatch import MicrobatchModel, reload_periods
from tablewright.plans import Inputs
from tablewright.quality.contracts import Contract
from tablewright.session import run_concurrently
from tablewright.skew import skew_join_aggregate
from tablewright.warehouse import Layout, Partitioning, Relation, Transform, Writer


@dataclass(frozen=True)
class _MicroBatch:
    """A single micro-batch. ``stream_id`` is stable across restarts from the same checkpoint."""

    rows: DataFrame
    stream_id: str
    number: int

    def load_once(
        self, table: Relation, df: DataFrame, config: LoadConfig = APPEND
    ) -> None:
        writer = Writer(table)
        property_key = f"arrival.{self.stream_id}"
        if int(writer.note(property_key) or -1) < self.number:
            load_with(writer, df, config, {property_key: str(self.number)})


def append_to(
    stream: DataFrame, table: Relation, contract: Contract, quarantine: Relation
) -> DataStreamWriter:
    """Append rows that satisfy the contract to ``table``, and the rest to ``quarantine``."""

    def process_batch(batch: _MicroBatch) -> None:
        run_concurrently(
            table.spark,
            [
                lambda: batch.load_once(table, contract.satisfying(batch.rows)),
                lambda: batch.load_once(quarantine, contract.violating(batch.rows)),
            ],
        )

    return _for_each_arrival(contract.conform(stream), process_batch)


def upsert_to(
    stream: DataFrame,
    table: Relation,
    key: Names,
    batch_column: str,
    quarantine: Relation,
    layout: Layout | None = None,
) -> DataStreamWriter:
    """Upsert source batches into ``table`` on ``key``.

    Source batches must arrive complete and in ascending order of ``batch_column``. If a micro-batch
    contains several, they are applied in one load, using the latest source batch for each key.
    Rows with a null key column could never be replaced, so they go to ``quarantine``.
    """
    key = list(as_tuple(key))
    has_key = all_of(as_column(name).isNotNull() for name in key)

    def process_batch(batch: _MicroBatch) -> None:
        df = batch.rows
        max_batch_df = df.groupBy(*map(quoted, key)).agg(
            F.max(quoted(batch_column)).alias(batch_column)
        )
        latest_df = skew_join_aggregate(
            df, max_batch_df, [*key, batch_column], "left_semi"
        ).to(df.schema)
        run_concurrently(
            table.spark,
            [
                lambda: batch.load_once(
                    table, latest_df, LoadConfig(DeleteByKey(key), layout=layout)
                ),
                lambda: batch.load_once(quarantine, df.filter(~has_key)),
            ],
        )

    return _for_each_arrival(stream, process_batch)


def summarize_to(
    stream: DataFrame,
    event_time: str,
    raw_table: Relation,
    model: MicrobatchModel,
    summary: Relation,
) -> DataStreamWriter:
    """Keep ``summary`` up to date by recomputing the periods affected by each micro-batch.

    A micro-batch holds only part of a period, so rows accumulate in ``raw_table``, partitioned by
    period. The model reads the affected partitions through an input named after that table.
    """
    append_config = LoadConfig(
        layout=Layout(Partitioning.by_time(event_time, model.period))
    )
    inputs = Inputs.of({raw_table.name: raw_table}, {raw_table.name: event_time})

    def process_batch(batch: _MicroBatch) -> None:
        batch.load_once(raw_table, batch.rows, append_config)
        periods_df = (
            batch.rows.select(period_start(model.period, event_time))
            .dropna()
            .distinct()
        )
        reload_periods(summary, model, inputs, [row[0] for row in periods_df.collect()])

    return _for_each_arrival(stream, process_batch)


def snapshot_to(
    stream: DataFrame,
    history: Relation,
    extracted_at: str,
    spec: Snapshot,
    source: Transform,
) -> DataStreamWriter:
    """Snapshot each full extract. Extracts must arrive complete and in ascending order."""
    return _for_each_arrival(
        stream,
        lambda batch: snapshot_extracts(
            history, batch.rows, extracted_at, spec, source
        ),
    )


def _for_each_arrival(
    stream: DataFrame, apply: Callable[[_MicroBatch], object]
) -> DataStreamWriter:
    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply(_MicroBatch(batch_df, stream_id, batch_id))

    return stream.writeStream.foreachBatch(on_batch)
