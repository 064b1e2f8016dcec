"""Audit logging of the start time, end time and row counts of incremental loads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablewright.operators.incremental import LoadConfig, load_batch, load_with
from tablewright.periods import TimeLike, as_utc, utc_now
from tablewright.session import create_report_df
from tablewright.warehouse import Relation, Writer

_AUDIT_LOG_SCHEMA = (
    "run_id STRING, run_started_at TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, table_name STRING, "
    "phase STRING, target_rows BIGINT, rows_deleted BIGINT, rows_inserted BIGINT"
)


@dataclass(frozen=True)
class AuditTrail:
    """Appends the audit entries of one run to the ``log`` table. All timestamps are UTC.

    Each load logs an entry with phase ``start`` and, if it succeeds, one with phase ``end``.

    Attributes:
        label_columns: DDL for extra columns that identify a load in the run, e.g. ``batch_no INT``.
    """

    log: Relation
    label_columns: str = ""
    run_started_at: TimeLike = field(default_factory=utc_now)
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))

    def load_batch(
        self,
        table: Relation,
        incoming: DataFrame,
        config: LoadConfig,
        labels: Sequence = (),
    ) -> None:
        """Load a batch and log its start and end. ``labels`` are the label column values.

        Deleted and inserted rows are counted during the write, and the table is recounted
        afterwards. If the counts don't reconcile, rows were lost during the load.
        """
        writer = Writer(table, count_rows=True)
        self._record(table, "start", writer.stored_rows, None, None, *labels)
        load_with(writer, incoming, config)
        self._record(table, "end", table.read().count(), *writer.counts, *labels)

    def entries(self) -> DataFrame:
        """Return the audit entries of all runs."""
        return self.log.read() if self.log.exists() else self._as_rows([])

    def _record(self, table: Relation, *values) -> None:
        run_metadata = (self.run_id, as_utc(self.run_started_at), utc_now())
        load_batch(
            self.log,
            self._as_rows([(*run_metadata, f"{table.database}.{table.name}", *values)]),
        )

    def _as_rows(self, entries: Sequence[tuple]) -> DataFrame:
        schema = ", ".join(filter(None, [_AUDIT_LOG_SCHEMA, self.label_columns]))
        return create_report_df(self.log.spark, entries, schema)
