"""One-off corrections to existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.build import build_table
from tablewright.operators.maintenance import delete_where, retype_columns, update_where
from tablewright.shop.sources import read_source
from tablewright.warehouse import Database, Layout, Partitioning, Relation


def retyped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``user_id`` to string and ``order_date`` to timestamp in the orders table."""
    new_types = {"user_id": "string", "order_date": "timestamp_ntz"}
    return retype_columns(_build_orders_table(spark, data_dir), new_types).read()


def revised_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark shipped orders placed before 2020 as completed, and add a ``revision`` column."""
    orders = _build_orders_table(spark, data_dir)
    stale_predicates = ["status = 'shipped'", "order_date < DATE '2020-01-01'"]
    update_where(orders, {"status": F.lit("completed")}, stale_predicates)
    return update_where(orders, {"revision": F.lit(1)}).read()


def events_after_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired probe and page view events without rewriting later daily partitions."""
    events = read_source(spark, data_dir, "shop_events")
    table = build_table(
        Database.scratch(spark, "corrections")["events"],
        events.select("id", "user_id", "kind", "event_time"),
        Layout(Partitioning.by_time("event_time", "day")),
    )
    purge_predicates = [
        "kind IN ('probe', 'view')",
        "event_time < TIMESTAMP_NTZ '2020-01-15'",
    ]
    return delete_where(table, purge_predicates).read()


def _build_orders_table(spark: SparkSession, data_dir: str) -> Relation:
    table = Database.scratch(spark, "corrections")["orders"]
    return build_table(table, read_source(spark, data_dir, "raw_orders"))
