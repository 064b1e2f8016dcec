"""Transformations from source snapshots to SCD Type 2 versions. Nothing here writes a table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import as_column, quoted, quoted_list
from tablewright.errors import ConfigError, InvalidTargetError
from tablewright.history.spec import OnDelete, Snapshot
from tablewright.periods import TimeLike, time_literal
from tablewright.schemas import fields_by_name, merge_schemas, conform_to_schema
from tablewright.session import create_report_df
from tablewright.skew import skew_join_aggregate, skew_anti_join
from tablewright.sources.deliveries import list_batch_labels

_RUN_PAIR_SCHEMA = "_run TIMESTAMP_NTZ, _next_run TIMESTAMP_NTZ"


def first_versions(
    source: DataFrame, spec: Snapshot, now: TimeLike | None
) -> DataFrame:
    """Build an initial history with one open version per source row."""
    _require_no_reserved_columns(source, spec)
    spec.tracked_among(source.columns)
    return source.withColumns(spec.opening(spec.key_parts(), spec.update_time(now)))


def next_history(
    history: DataFrame,
    source: DataFrame,
    spec: Snapshot,
    now: TimeLike,
    one_open: bool = True,
) -> DataFrame:
    """Return ``history`` after applying the ``source`` snapshot. Closed versions bypass the join.

    ``one_open`` assumes at most one open version per key, which saves a second join.
    """
    updated = apply_snapshot(
        history.filter(spec.columns.is_open), source, spec, now, one_open
    )
    return updated.union(
        conform_to_schema(history.filter(f"NOT {spec.columns.is_open}"), updated.schema)
    )


def apply_snapshot(
    open_versions: DataFrame,
    source: DataFrame,
    spec: Snapshot,
    now: TimeLike,
    one_open: bool = True,
) -> DataFrame:
    """Apply ``source`` to the open versions, returning the unchanged, closed and new versions."""
    changes = detect_changes(open_versions, source, spec, now, one_open)
    existing = F.coalesce("closed", "old")
    if one_open:
        versions = changes.select(
            F.explode(F.array(existing, "opened")).alias("version")
        )
    else:
        new_id = F.col("opened")[spec.columns.scd_id]
        opened = (
            changes.filter("opened IS NOT NULL")
            .groupBy(new_id)
            .agg(F.first("opened").alias("v"))
        )
        versions = changes.select(existing.alias("version")).union(opened.select("v"))
    return versions.filter("version IS NOT NULL").select("version.*")


def detect_changes(
    open_versions: DataFrame,
    source: DataFrame,
    spec: Snapshot,
    now: TimeLike,
    one_open: bool = True,
) -> DataFrame:
    """Join open versions to source rows and determine which versions to close and open.

    Returns full versions as struct columns, null where they don't apply: ``old`` as stored,
    ``closed`` if the run ends it, and ``opened`` if the run starts one. ``present`` indicates
    whether the key is in the source. New source columns are added and types are widened.
    """
    _require_no_reserved_columns(source, spec)
    stored_fields = fields_by_name(open_versions.schema)
    if missing := [
        name for name in spec.bookkeeping_names if name.lower() not in stored_fields
    ]:
        raise InvalidTargetError(f"the history lacks the bookkeeping columns {missing}")
    names, old = spec.columns, F.col("old")
    key = [F.col(f"key{i}") for i in range(len(spec.key))]
    in_source = F.expr("new IS NOT NULL")
    is_new = F.expr("old IS NULL")
    is_tombstone = (
        old[names.is_deleted].eqNullSafe(True)
        if spec.keeps_tombstones
        else F.lit(False)
    )
    is_updated = in_source & ~is_new & (is_tombstone | _has_changed(source, spec))
    is_deleted = (
        F.lit(False)
        if spec.on_delete is OnDelete.IGNORE
        else ~in_source & ~is_tombstone
    )
    effective_at = (
        F.when(~in_source, time_literal(now))
        .when(is_tombstone, F.greatest("updated", old[names.valid_from]))
        .otherwise(F.col("updated"))
    )

    def build_version(
        row: Column, id_parts: list[Column], deleted: bool = False
    ) -> Column:
        values = spec.opening(id_parts, effective_at, deleted)
        values[names.scd_id] = values[names.scd_id].cast(
            stored_fields[names.scd_id.lower()].dataType
        )
        return with_fields(row, values)

    opened = F.when(is_new | is_updated, build_version(F.col("new"), key))
    if spec.keeps_tombstones:
        opened = opened.when(
            is_deleted, build_version(old, [old[names.scd_id]], deleted=True)
        )
    return _join_versions_to_source(open_versions, source, spec, now, one_open).select(
        "old",
        F.when(
            is_updated | is_deleted, with_fields(old, {names.valid_to: effective_at})
        ).alias("closed"),
        opened.alias("opened"),
        in_source.alias("present"),
    )


def replay_extracts(
    extracts: DataFrame, spec: Snapshot, extracted_at: str
) -> DataFrame:
    """Compute the history that one run per extract would produce, using a single shuffle.

    Use this to backfill from an archive of full extracts. Keys must be unique within each extract,
    and the snapshot must track columns and close deleted keys.
    """
    if spec.updated_at or spec.on_delete is not OnDelete.CLOSE:
        raise ConfigError(
            "only a snapshot by run time that closes deleted keys can be replayed"
        )
    columns = extracts.drop(extracted_at).columns
    run_time = as_column(extracted_at).cast("timestamp_ntz")
    run_times = list_batch_labels(extracts.select(run_time.alias("run")), "run")
    run_pairs = create_report_df(
        extracts.sparkSession, pairwise([*run_times, None]), _RUN_PAIR_SCHEMA
    )
    extracts = extracts.join(run_pairs, run_time == F.col("_run"))
    values = F.expr(f"struct({quoted_list(spec.tracked_among(columns))})")

    # A key has at most one row per extract, which bounds the size of these windows.
    key_window = Window.partitionBy(spec.key_parts()).orderBy(run_time)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    expected_run = F.lag("_next_run").over(key_window)
    deleted_at = F.last("_next_run").over(full_window)
    is_unchanged = expected_run.eqNullSafe(F.col("_run")) & (
        F.lag(values).over(key_window) == values
    )
    version_starts = extracts.withColumns(
        {"_opens": ~is_unchanged, "_due": expected_run, "_last_due": deleted_at}
    )
    version_starts = version_starts.filter("_opens")
    open_end = time_literal(spec.columns.open_end)
    end = F.coalesce(F.lead("_due").over(key_window), "_last_due", open_end)
    scd_columns = spec.opening(spec.key_parts(), run_time) | {
        spec.columns.valid_to: end
    }
    return version_starts.withColumns(scd_columns).select(
        *map(quoted, [*columns, *scd_columns])
    )


def with_fields(version: Column, values: Mapping[str, Column]) -> Column:
    """Return the ``version`` struct with the given fields added or replaced."""
    return reduce(
        lambda row, name: row.withField(quoted(name), values[name]), values, version
    )


def _join_versions_to_source(
    open_versions: DataFrame,
    source: DataFrame,
    spec: Snapshot,
    now: TimeLike,
    one_open: bool,
) -> DataFrame:
    """Full outer join open versions and source rows, each as a struct of the merged schema."""
    schema = merge_schemas(open_versions.schema, source.schema)
    join_keys = [f"key{i}" for i in range(len(spec.key))]
    key = [
        part.alias(name) for part, name in zip(spec.key_parts(), join_keys, strict=True)
    ]
    row = F.struct("*")
    updated_at = spec.update_time(now).alias("updated")
    old = conform_to_schema(open_versions, schema).select(*key, row.alias("old"))
    new = conform_to_schema(source, schema).select(*key, row.alias("new"), updated_at)
    if one_open:
        return old.join(new, join_keys, "full")
    # Spark cannot split a hot key in a full outer join, but it can in a left join plus an anti join.
    unmatched = skew_anti_join(new, old, join_keys)
    return skew_join_aggregate(old, new, join_keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def _has_changed(source: DataFrame, spec: Snapshot) -> Column:
    if not spec.track:
        return F.expr(f"updated > old.{quoted(spec.columns.valid_from)}")
    tracked = map(quoted, spec.tracked_among(source.columns))
    return ~F.expr(" AND ".join(f"old.{name} <=> new.{name}" for name in tracked))


def _require_no_reserved_columns(source: DataFrame, spec: Snapshot) -> None:
    columns = fields_by_name(source.schema)
    if conflicts := [
        name for name in spec.bookkeeping_names if name.lower() in columns
    ]:
        raise ConfigError(
            f"the source has columns {conflicts}; choose other bookkeeping names"
        )
