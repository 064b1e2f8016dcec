"""SCD Type 2 history tables: one row per version of a key, valid over [start, end)."""

from tablewright.history.as_of import join_as_of
from tablewright.history.changes import apply_changes, find_changes, recorded_changes
from tablewright.history.reports import audit_versions, count_by_day, count_transitions
from tablewright.history.runs import (
    apply_change_set,
    backfill_history,
    run_snapshot,
    snapshot_extracts,
)
from tablewright.history.spec import ALL_COLUMNS, HistoryColumns, OnDelete, Snapshot
from tablewright.history.versions import first_versions, next_history, replay_extracts

__all__ = [
    "ALL_COLUMNS",
    "HistoryColumns",
    "OnDelete",
    "Snapshot",
    "apply_change_set",
    "apply_changes",
    "audit_versions",
    "backfill_history",
    "count_by_day",
    "count_transitions",
    "find_changes",
    "first_versions",
    "join_as_of",
    "next_history",
    "recorded_changes",
    "replay_extracts",
    "run_snapshot",
    "snapshot_extracts",
]
