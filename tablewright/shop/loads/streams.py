"""Streaming loads that ingest files as they arrive.

Each ``stream_*`` function returns a writer that updates its tables in ``database`` from the Parquet
files under ``folder``. Run it with ``tablewright.streaming.catch_up``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.history import OnDelete, Snapshot
from tablewright.operators.microbatch import MicrobatchModel
from tablewright.periods import TimeRange
from tablewright.plans import Inputs
from tablewright.quality.contracts import Contract
from tablewright.shop.loads.events import FIRST_DAY, dated_events
from tablewright.shop.loads.orders import ORDER_COLUMNS
from tablewright.shop.sources import SCHEMAS, estimate_folder_shards
from tablewright.streaming import (
    append_to,
    read_arrivals,
    snapshot_to,
    summarize_to,
    upsert_to,
)
from tablewright.warehouse import Database, Layout

EVENT_CONTRACT = Contract(
    "id BIGINT, user_id BIGINT, event_time TIMESTAMP_NTZ NOT NULL, kind STRING NOT NULL, "
    "url_path STRING, is_mobile BOOLEAN, amount BIGINT, payload STRING, loaded_at TIMESTAMP_NTZ"
)


def stream_events(database: Database, folder: str) -> DataStreamWriter:
    """Append to ``events``, routing rows with a null event time or kind to ``events_quarantine``."""
    stream = read_arrivals(database.spark, folder, SCHEMAS["shop_events"])
    return append_to(
        stream, database["events"], EVENT_CONTRACT, database["events_quarantine"]
    )


def read_routed_events(database: Database) -> DataFrame:
    """Return all events written by ``stream_events``, labelled with their destination."""
    columns = ["id", "kind", "event_time", "loaded_at"]
    accepted = database["events"].read()
    quarantined = database["events_quarantine"].read()
    return accepted.selectExpr(*columns, "'target' AS destination").union(
        quarantined.selectExpr(*columns, "'quarantine' AS destination")
    )


def stream_orders(database: Database, folder: str) -> DataStreamWriter:
    """Upsert order batches into ``orders``, quarantining rows with a null id."""
    stream = read_arrivals(database.spark, folder, SCHEMAS["order_batches"])
    orders = stream.select(*ORDER_COLUMNS)
    table = database["orders"]
    quarantine = database["orders_quarantine"]
    layout = Layout(
        shard_key="id", shards=estimate_folder_shards(database.spark, folder)
    )
    return upsert_to(orders, table, "id", "batch_no", quarantine, layout)


def activity_by_day_and_kind(inputs: Inputs) -> DataFrame:
    """Aggregate event count, distinct user count and total amount by day and kind."""
    return (
        dated_events(inputs)
        .groupBy("event_day", "kind")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("amount").alias("amount_cents"),
        )
    )


def stream_daily_activity(database: Database, folder: str) -> DataStreamWriter:
    """Update ``daily_activity`` from the event stream, with no cutoff for late-arriving events."""
    events = (
        read_arrivals(database.spark, folder, SCHEMAS["shop_events"])
        .filter(TimeRange(start=FIRST_DAY).contains("event_time"))
        .select("id", "user_id", "kind", "amount", "event_time")
    )
    model = MicrobatchModel(
        activity_by_day_and_kind, "event_day", period="day", slices_per_job=None
    )
    events_table = database["shop_events"]
    summary_table = database["daily_activity"]
    return summarize_to(events, "event_time", events_table, model, summary_table)


def stream_account_tiers(database: Database, folder: str) -> DataStreamWriter:
    """Maintain ``tier_history`` from full account extracts, closing deleted accounts' versions."""
    num_shards = estimate_folder_shards(database.spark, folder)
    return snapshot_to(
        read_arrivals(database.spark, folder, SCHEMAS["profile_extracts"]).select(
            "id", "tier", "extracted_at"
        ),
        database["tier_history"],
        "extracted_at",
        Snapshot(
            key="id",
            track="tier",
            on_delete=OnDelete.CLOSE,
            check_key=False,
            shards=num_shards,
        ),
        lambda extract: extract.select("id", "tier").dropDuplicates(["id"]),
    )
