"""Jobs on the legacy account history, which has its own column names and data quality issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.history import (
    HistoryColumns,
    Snapshot,
    audit_versions,
    count_by_day,
    join_as_of,
    run_snapshot,
)
from tablewright.operators.build import build_table
from tablewright.shop.sources import read_source
from tablewright.sources.deliveries import get_last_batch
from tablewright.warehouse import Database

LEGACY_HISTORY_COLUMNS = HistoryColumns(
    scd_id="hist_id",
    updated_at="hist_updated_at",
    valid_from="hist_from",
    valid_to="hist_to",
    open_end="2099-12-31",
)


def continued_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings a copy of the inherited history up to date with the latest extract."""
    history = build_table(
        Database.scratch(spark, "histories")["account_history"],
        read_source(spark, data_dir, "profile_history"),
    )
    extracted_at, extract = get_last_batch(
        read_source(spark, data_dir, "profile_extracts"), "extracted_at"
    )
    accounts = extract.filter("updated_at IS NOT NULL").select(
        "id", "email", "tier", "updated_at"
    )
    spec = Snapshot(key="id", updated_at="updated_at", columns=LEGACY_HISTORY_COLUMNS)
    return (
        run_snapshot(history, accounts.distinct(), spec, extracted_at)
        .read()
        .drop("updated_at")
    )


def events_with_account_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to its user's account version and tier as of the event time."""
    events = read_source(spark, data_dir, "shop_events")
    return join_as_of(
        events.selectExpr("id AS event_id", "user_id", "event_time"),
        read_source(spark, data_dir, "profile_history"),
        on="user_id",
        at="event_time",
        key="id",
        take=["hist_id", "tier"],
        columns=LEGACY_HISTORY_COLUMNS,
    )


def daily_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per tier for each day from 2019-07-01 to 2020-01-01."""
    history = read_source(spark, data_dir, "profile_history")
    counts = count_by_day(
        history, "id", "tier", "2019-07-01", "2020-01-01", LEGACY_HISTORY_COLUMNS
    )
    return counts.withColumnRenamed("key_count", "account_count")


def broken_account_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with validity overlaps, gaps, inverted intervals or multiple open versions."""
    return audit_versions(
        read_source(spark, data_dir, "profile_history"), "id", LEGACY_HISTORY_COLUMNS
    )
