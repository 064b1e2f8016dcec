"""Change sets: the row-level changes that snapshot runs make to a history table.

Each change row has ``change_type`` followed by the history columns. An ``insert`` opens a version.
An ``update`` or ``delete`` closes the version with the same id, and has all its timestamps set to
the closing time. An update contains the new values, while a delete contains only the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import as_column, quoted
from tablewright.history.spec import Snapshot
from tablewright.history.versions import detect_changes, with_fields
from tablewright.periods import TimeLike, time_literal
from tablewright.schemas import merge_schemas, conform_to_schema
from tablewright.skew import skew_join_aggregate


def find_changes(
    history_df: DataFrame, source_df: DataFrame, spec: Snapshot, now: TimeLike
) -> DataFrame:
    """Compute the change set that a snapshot of ``source_df`` would apply to ``history_df``.

    Assumes the history has at most one open version per key.
    """
    transitions_df = detect_changes(
        history_df.filter(spec.columns.is_open), source_df, spec, now
    )
    return _to_change_rows(
        transitions_df.withColumn("successor", F.expr("IF(present, opened, NULL)")),
        spec,
    )


def recorded_changes(history_df: DataFrame, spec: Snapshot) -> DataFrame:
    """Reconstruct the changes made by all previous runs from the history."""
    open_end = {spec.columns.valid_to: time_literal(spec.columns.open_end)}
    transitions_df = pair_with_successors(history_df, spec).withColumn(
        "opened", with_fields(F.col("version"), open_end)
    )
    return _to_change_rows(transitions_df, spec)


def apply_changes(
    history_df: DataFrame, changes_df: DataFrame, spec: Snapshot
) -> DataFrame:
    """Apply the changes from one or more runs to ``history_df``.

    This keeps a replica of a history table in sync without access to the source.
    """
    history_cols = spec.columns
    schema = merge_schemas(history_df.schema, changes_df.drop("change_type").schema)
    history_df = conform_to_schema(history_df, schema)
    open_versions_df = history_df.filter(history_cols.is_open).union(
        conform_to_schema(inserted_versions(changes_df), schema)
    )
    return history_df.filter(f"NOT {history_cols.is_open}").union(
        close_versions(open_versions_df, changes_df, spec)
    )


def inserted_versions(changes_df: DataFrame) -> DataFrame:
    """Return the versions inserted by a change set."""
    return changes_df.filter("change_type = 'insert'").drop("change_type")


def close_versions(
    versions_df: DataFrame,
    changes_df: DataFrame,
    spec: Snapshot,
    shard_key: Sequence[str] = (),
) -> DataFrame:
    """Set the end timestamp on the open versions that ``changes_df`` updates or deletes.

    Joins on the version id, or on ``shard_key`` if given, to avoid shuffling the versions. The
    latter requires at most one open version per key. Each run then closes at most one version of a
    key, which bounds the changes collected for it.
    """
    history_cols = spec.columns
    version_id = as_column(history_cols.scd_id)
    closed_at = F.col("_closed_at")
    end_times = changes_df.filter("change_type != 'insert'").groupBy(
        *map(quoted, shard_key), version_id
    )
    end_times = end_times.agg(F.min(quoted(history_cols.valid_to)).alias("_closed_at"))
    if shard_key:
        closed_at_by_id = F.map_from_entries(
            F.collect_list(F.struct(version_id, closed_at))
        )
        end_times = end_times.groupBy(*map(quoted, shard_key)).agg(
            closed_at_by_id.alias("_closed_at")
        )
        closed_at = F.try_element_at(closed_at, version_id)
    joined_df = skew_join_aggregate(
        versions_df, end_times, shard_key or history_cols.scd_id
    )
    valid_to = F.coalesce(closed_at, as_column(history_cols.valid_to))
    return conform_to_schema(
        joined_df.withColumn(history_cols.valid_to, valid_to), versions_df.schema
    )


def pair_with_successors(history_df: DataFrame, spec: Snapshot) -> DataFrame:
    """Pair each version with its successor, returning both as structs.

    ``closed`` equals ``version`` if it has ended, and ``successor`` is the non-tombstone version
    that started at that time, if any. Each run adds at most one version per key, which bounds the
    window partition size.
    """
    history_cols = spec.columns
    version = F.struct(*map(quoted, history_df.columns))
    version_window = Window.partitionBy(spec.key_parts()).orderBy(
        history_cols.start(), history_cols.end().asc_nulls_last()
    )
    next_version = F.col("following")
    is_successor = (
        next_version[history_cols.valid_from] == F.col("closed")[history_cols.valid_to]
    )
    if spec.keeps_tombstones:
        is_successor &= ~next_version[history_cols.is_deleted]
    return history_df.select(
        version.alias("version"),
        F.when(history_cols.end().isNotNull(), version).alias("closed"),
        F.lead(version).over(version_window).alias("following"),
    ).select("version", "closed", F.when(is_successor, next_version).alias("successor"))


def _to_change_rows(transitions_df: DataFrame, spec: Snapshot) -> DataFrame:
    """Convert the ``opened``, ``closed`` and ``successor`` version structs into change rows."""
    history_cols = spec.columns
    closed = F.col("closed")
    successor = F.col("successor")
    preserved_cols = {
        name.lower() for name in [*spec.key_columns, *spec.bookkeeping_names]
    }
    null_fields = {
        field.name: F.lit(None).cast(field.dataType)
        for field in transitions_df.schema["closed"].dataType
        if field.name.lower() not in preserved_cols
    }
    timestamp_cols = [
        history_cols.updated_at,
        history_cols.valid_from,
        history_cols.valid_to,
    ]
    closing_change = with_fields(
        F.coalesce(successor, with_fields(closed, null_fields)),
        {history_cols.scd_id: closed[history_cols.scd_id]}
        | dict.fromkeys(timestamp_cols, closed[history_cols.valid_to]),
    )
    closing_type = F.when(successor.isNull(), "delete").otherwise("update")
    changes_by_type = F.create_map(
        closing_type,
        F.when(closed.isNotNull(), closing_change),
        F.lit("insert"),
        F.col("opened"),
    )
    return (
        transitions_df.select(F.explode(changes_by_type).alias("change_type", "change"))
        .filter("change IS NOT NULL")
        .select("change_type", "change.*")
    )
