"""Profiling jobs for the shop's sources: freshness, column statistics and arrival delays."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.periods import TimeLike
from tablewright.quality.freshness import (
    FreshnessRule,
    compute_arrival_delays,
    check_freshness,
)
from tablewright.quality.profile import estimate_distinct, profile_catalog
from tablewright.session import run_concurrently
from tablewright.shop.marts.staging import create_staging_view
from tablewright.shop.sources import read_source, source_inputs, source_path
from tablewright.sources.external import register_source
from tablewright.warehouse import Database

LOADED_AT_COLUMNS = {
    "shop_events": "loaded_at",
    "order_batches": "loaded_at",
    "visit_batches": "loaded_at",
    "order_extracts": "extracted_at",
    "profile_extracts": "updated_at",
}
CATALOG_SOURCES = (
    "raw_customers",
    "raw_orders",
    "raw_payments",
    "shop_events",
    "subscriptions",
)


def source_ages(
    spark: SparkSession, data_dir: str, now: TimeLike = "2020-01-29 12:00"
) -> DataFrame:
    """Check the freshness of each ingested source: warn after ten hours, error after one day."""
    rules = [
        FreshnessRule(
            source,
            column,
            warn_after=timedelta(hours=10),
            error_after=timedelta(days=1),
        )
        for source, column in LOADED_AT_COLUMNS.items()
    ]
    return check_freshness(source_inputs(spark, data_dir), rules, now)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main sources, using their file schemas, and the orders staging view."""
    database = Database.scratch(spark, "catalogued")
    paths = {name: source_path(data_dir, name) for name in CATALOG_SOURCES}
    run_concurrently(
        spark,
        [partial(register_source, database[n], path) for n, path in paths.items()],
    )
    create_staging_view(database, "stg_orders")
    return profile_catalog(database.relations()).drop("database_name", "column_comment")


def event_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each event column, to help choose keys and indexes."""
    return estimate_distinct(read_source(spark, data_dir, "shop_events"))


def event_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily event arrival delays, to help size the lookback window of time-sliced loads."""
    return compute_arrival_delays(
        read_source(spark, data_dir, "shop_events"), "event_time", "loaded_at"
    )
