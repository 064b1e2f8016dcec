"""SCD Type 2 order status history, built from weekly full extracts of the order database."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.history import (
    ALL_COLUMNS,
    OnDelete,
    Snapshot,
    apply_change_set,
    backfill_history,
    count_transitions,
    find_changes,
    first_versions,
    recorded_changes,
    replay_extracts,
    run_snapshot,
    snapshot_extracts,
)
from tablewright.operators.build import build_table
from tablewright.periods import TimeRange
from tablewright.shop.sources import read_source, estimate_source_shards
from tablewright.sources.deliveries import iter_batches, get_first_batch, get_last_batch
from tablewright.warehouse import Database, Index

ORDER_STATUS_SNAPSHOT = Snapshot(
    key="order_id", track="status", on_delete=OnDelete.CLOSE
)
RAW_ORDER_STATUS_SNAPSHOT = Snapshot(key="id", track="status", on_delete=OnDelete.CLOSE)


def order_status_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Record a version for each status an order has had. A delete closes the current version.

    Extracts come from a table with a primary key, so key validation is skipped.
    """
    database = database or Database.scratch(spark, "histories")
    num_shards = estimate_source_shards(spark, data_dir, "order_extracts")
    history = snapshot_extracts(
        database["order_history"],
        read_source(spark, data_dir, "order_extracts"),
        "extracted_at",
        replace(ORDER_STATUS_SNAPSHOT, shards=num_shards, check_key=False),
        lambda extract: extract.selectExpr(
            "id AS order_id", "user_id AS customer_id", "order_date", "status"
        ),
    )
    return history.read()


def order_history_with_tombstones(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build a status history with a tombstone version for each period an order was absent."""
    database = database or Database.scratch(spark, "histories")
    num_shards = estimate_source_shards(spark, data_dir, "order_extracts")
    history = snapshot_extracts(
        database["order_lives"],
        read_source(spark, data_dir, "order_extracts"),
        "extracted_at",
        Snapshot(
            key="id", track="status", on_delete=OnDelete.TOMBSTONE, shards=num_shards
        ),
        lambda extract: extract.select("id", "user_id", "status"),
    )
    return history.read().select(
        "id", "user_id", "status", "is_deleted", "scd_id", "valid_from", "valid_to"
    )


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that each extract applies to the status history."""
    changes = recorded_changes(
        _replay_status_history(spark, data_dir), RAW_ORDER_STATUS_SNAPSHOT
    )
    return changes.drop("scd_updated_at")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions, including deletes, with the time spent in the old status."""
    return count_transitions(
        _replay_status_history(spark, data_dir), RAW_ORDER_STATUS_SNAPSHOT, "status"
    )


def order_history_from_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history by staging each extract's change set, then applying it.

    The staged change set can be inspected, or sent to a history replica, before it is applied.
    """
    database = Database.scratch(spark, "histories")
    extracts = _read_status_extracts(spark, data_dir)
    spec = replace(
        RAW_ORDER_STATUS_SNAPSHOT,
        shards=estimate_source_shards(spark, data_dir, "order_extracts"),
    )
    versions = first_versions(extracts.drop("extracted_at").limit(0), spec, None)
    for extracted_at, extract in iter_batches(extracts, "extracted_at"):
        changes = find_changes(
            versions, extract.drop("extracted_at"), spec, extracted_at
        )
        staged_changes = build_table(database["latest_changes"], changes).read()
        versions = apply_change_set(
            database["order_history"], staged_changes, spec, extracted_at
        ).read()
    return versions


def caseless_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a status history with case-insensitive change detection, sorted by order date.

    Only the first run specifies the sort key, index and collation; they persist in table metadata.
    """
    extracts = read_source(spark, data_dir, "order_extracts")
    history = Database.scratch(spark, "histories")["order_history"]
    initial_spec = replace(
        RAW_ORDER_STATUS_SNAPSHOT,
        sort_key="order_date",
        indexes=[Index("status", kind="hash")],
        collation="UTF8_LCASE",
        shards=estimate_source_shards(spark, data_dir, "order_extracts"),
    )
    first_extract = get_first_batch(extracts, "extracted_at").rows
    for df, spec in [
        (first_extract, initial_spec),
        (extracts, RAW_ORDER_STATUS_SNAPSHOT),
    ]:
        snapshot_extracts(
            history, df, "extracted_at", spec, lambda e: e.drop("extracted_at")
        )
    status = F.col("status").cast("string").alias("status")
    return history.read().select(
        "id", "user_id", "order_date", status, "valid_from", "valid_to"
    )


def backfilled_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an order history from the archived extracts, then snapshot the latest extract.

    All columns are tracked, so correcting the customer or order date also creates a new version.
    """
    extracts = read_source(spark, data_dir, "order_extracts")
    extracted_at, latest_extract = get_last_batch(extracts, "extracted_at")
    archived_extracts = extracts.filter(
        TimeRange(end=extracted_at).contains("extracted_at")
    )
    spec = Snapshot(key="id", track=ALL_COLUMNS, on_delete=OnDelete.CLOSE)
    history = Database.scratch(spark, "histories")["order_history"]
    backfill_history(history, archived_extracts, "extracted_at", spec)
    run_snapshot(history, latest_extract.drop("extracted_at"), spec, extracted_at)
    return history.read().drop("scd_id", "scd_updated_at")


def _read_status_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_extracts").drop("order_date")


def _replay_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_extracts(
        _read_status_extracts(spark, data_dir),
        RAW_ORDER_STATUS_SNAPSHOT,
        "extracted_at",
    )
