"""Incremental updates to SCD Type 2 history tables.

Open and closed versions are stored in separate partitions. A run reads and rewrites the open
partition and only appends files to the closed one, so its cost does not grow with the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import quoted
from tablewright.errors import InvalidTargetError
from tablewright.history.changes import close_versions, inserted_versions
from tablewright.history.spec import Snapshot
from tablewright.history.versions import (
    apply_snapshot,
    detect_changes,
    first_versions,
    next_history,
    replay_extracts,
)
from tablewright.periods import TimeLike, as_utc, utc_now
from tablewright.quality.keys import require_unique
from tablewright.schemas import merge_schemas, conform_to_schema
from tablewright.sources.deliveries import iter_batches, get_last_batch
from tablewright.warehouse import Layout, Partitioning, Relation, Transform, Writer

_OPEN, _CLOSED = 1, 2

# Table metadata keys: the latest run time, and whether this library created the table, which
# guarantees at most one open version per key.
_LAST_RUN = "last_run"
_ONE_OPEN = "one_open_version"


def run_snapshot(
    history: Relation, source: DataFrame, spec: Snapshot, now: TimeLike | None = None
) -> Relation:
    """Record the state of ``source`` at ``now``, creating the history table on the first run.

    Runs are atomic and idempotent. A run fails if the key doesn't uniquely identify source rows,
    if ``now`` precedes the latest run, if it equals the latest run but the source has changed, or
    if the target is a view or lacks an SCD metadata column. History tables written by other systems
    are supported as is, even with multiple open versions per key.
    """
    now = utc_now() if now is None else as_utc(now)
    writer = Writer(history)
    if writer.stored:
        writer.require_table()
    if (last_run := writer.note(_LAST_RUN)) and now < as_utc(last_run):
        raise InvalidTargetError(
            f"{history} has had a run at {last_run}, which is after {now}"
        )
    if spec.check_key:
        _require_unique_key(source, spec.key)
    if last_run and now == as_utc(last_run):
        _require_no_change(writer, source, spec, now)
    elif writer.stored:
        _update_history(writer, source, spec, now)
    else:
        _initialize_history(writer, first_versions(source, spec, now), spec, now)
    return history


def snapshot_extracts(
    history: Relation,
    extracts: DataFrame,
    extracted_at: str,
    spec: Snapshot,
    source: Transform,
) -> Relation:
    """Run a snapshot for each full extract newer than the latest run, oldest first.

    Rows with the same ``extracted_at`` form one extract. The ``source`` transform is applied to each.
    """
    writer = Writer(history)
    last_run = writer.note(_LAST_RUN)
    for now, extract in iter_batches(extracts, extracted_at):
        if last_run is None or as_utc(now) > as_utc(last_run):
            run_snapshot(history, source(extract), spec, now)
    if not history.exists():
        _initialize_history(
            writer, first_versions(source(extracts), spec, None), spec, last_run=None
        )
    return history


def backfill_history(
    history: Relation, extracts: DataFrame, extracted_at: str, spec: Snapshot
) -> Relation:
    """Backfill a new history table from any number of archived extracts in a single job.

    Later runs behave as if each extract had been processed separately. See ``replay_extracts``.
    """
    writer = Writer(history)
    if writer.stored:
        raise InvalidTargetError(f"{history} exists already")
    if spec.check_key:
        _require_unique_key(extracts, [*spec.key, quoted(extracted_at)])
    versions = replay_extracts(extracts, spec, extracted_at)
    _initialize_history(
        writer, versions, spec, get_last_batch(extracts, extracted_at).label
    )
    return history


def apply_change_set(
    history: Relation, changes: DataFrame, spec: Snapshot, now: TimeLike
) -> Relation:
    """Apply the ``changes`` of the run at ``now`` to a history table; see ``apply_changes``.

    Closed versions are neither read nor rewritten. This is a no-op if that run or a later one has
    already been applied.
    """
    writer = Writer(history)
    metadata = {_LAST_RUN: str(as_utc(now))}
    if (last_run := writer.note(_LAST_RUN)) and as_utc(now) <= as_utc(last_run):
        return history
    new_versions = close_versions(inserted_versions(changes), changes, spec)
    if not writer.stored:
        _initialize_history(writer, new_versions, spec, now)
        return history
    layout = writer.stored.layout
    schema = merge_schemas(history.read().schema, new_versions.schema)
    shard_key = layout.shard_key if writer.note(_ONE_OPEN) else ()

    def close_changed_versions(existing: DataFrame) -> DataFrame:
        existing = conform_to_schema(existing, schema)
        is_open = F.expr(spec.columns.is_open)
        updated = close_versions(existing.filter(is_open), changes, spec, shard_key)
        updated = updated if shard_key else _repartition_by_shard(updated, layout)
        return updated.union(existing.filter(~is_open))

    get_partitions = (
        (lambda: [_OPEN])
        if layout.partitioning == _resolve_layout(spec).partitioning
        else None
    )
    writer.rewrite(
        close_changed_versions,
        get_partitions,
        metadata,
        added=conform_to_schema(new_versions, schema),
    )
    return history


def _initialize_history(
    writer: Writer, versions: DataFrame, spec: Snapshot, last_run: TimeLike | None
) -> None:
    metadata = {_ONE_OPEN: "yes"} | ({_LAST_RUN: str(last_run)} if last_run else {})
    layout = _resolve_layout(spec)
    writer.replace(_repartition_by_shard(versions, layout), layout, metadata)


def _update_history(
    writer: Writer, source: DataFrame, spec: Snapshot, now: TimeLike
) -> None:
    """Update the history incrementally, or rewrite it once to change its layout or widen a type."""
    history = writer.relation
    stored_layout = writer.stored.layout
    layout = _resolve_layout(spec, stored_layout)
    one_open = bool(writer.note(_ONE_OPEN))
    metadata = {_LAST_RUN: str(now)}
    if stored_layout.partitioning == layout.partitioning:
        open_versions = history.read([_OPEN])
        updated = apply_snapshot(
            open_versions,
            _repartition_by_shard(source, stored_layout),
            spec,
            now,
            one_open,
        )
        sharded = updated if one_open else _repartition_by_shard(updated, stored_layout)
        if writer.patch(sharded, [_OPEN], metadata):
            return
    rewritten = _repartition_by_shard(
        next_history(history.read(), source, spec, now, one_open), layout
    )
    writer.replace(
        rewritten, layout, writer.stored.notes | metadata, writer.stored.contract
    )


def _require_no_change(
    writer: Writer, source: DataFrame, spec: Snapshot, now: TimeLike
) -> None:
    """Reject a rerun on changed data: versions with the same key and start would share an id."""
    open_versions = writer.relation.read().filter(spec.columns.is_open)
    changes = detect_changes(
        open_versions, source, spec, now, bool(writer.note(_ONE_OPEN))
    )
    if not changes.filter("closed IS NOT NULL OR opened IS NOT NULL").isEmpty():
        raise InvalidTargetError(
            f"{writer.relation} has had a run at {now} on other rows"
        )


def _repartition_by_shard(df: DataFrame, layout: Layout) -> DataFrame:
    """Repartition ``df`` into one partition per shard, which the join and the write preserve."""
    if not layout.shard_key:
        return df
    return df.repartition(layout.shards, *map(quoted, layout.shard_key))


def _require_unique_key(source: DataFrame, key: Sequence[str]) -> None:
    require_unique(source.selectExpr(*key).toDF(*key), key)


def _resolve_layout(spec: Snapshot, base_layout: Layout | None = None) -> Layout:
    """Build a layout partitioned by open/closed state; ``spec`` options override ``base_layout``."""
    by_state = Partitioning(
        f"IF({spec.columns.is_open}, {_OPEN}, {_CLOSED})", gather=False
    )
    options = {
        name: getattr(spec, name)
        for name in ("shards", "indexes", "sort_key", "collation")
    }
    options["shard_key"] = spec.shards and spec.key_columns
    overrides = {name: value for name, value in options.items() if value}
    return replace(base_layout or Layout(), partitioning=by_state, **overrides)
