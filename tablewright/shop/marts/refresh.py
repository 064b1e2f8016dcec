"""Recurring refresh job that updates the warehouse from a single order extract."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.history import run_snapshot
from tablewright.operators.build import build_table
from tablewright.operators.incremental import APPEND, load_with
from tablewright.periods import TimeLike, as_utc, time_literal
from tablewright.quality.data_tests import relationships, run_tests
from tablewright.session import create_report_df, run_concurrently
from tablewright.shop.histories.orders import ORDER_STATUS_SNAPSHOT
from tablewright.shop.marts.models import enrich_orders_with_payments
from tablewright.shop.marts.staging import STAGING_MODELS, create_staging_view
from tablewright.shop.sources import attach_source, read_source
from tablewright.sources.deliveries import iter_batches
from tablewright.warehouse import Database, Relation, Writer
from tablewright.warehouse.layout import estimate_shard_count

_RUN_LOG_SCHEMA = (
    "run_at TIMESTAMP_NTZ, order_count BIGINT, paid_amount DECIMAL(38,2), versions_opened BIGINT, "
    "versions_closed BIGINT, orphan_orders BIGINT"
)
_LAST_RUN_PROPERTY = "last_run"


def refresh_shop(
    database: Database, extract: DataFrame, now: TimeLike, order_mart: Relation
) -> None:
    """Overwrite the raw orders, rebuild their mart, snapshot and test them, and log the run.

    ``database`` must contain the raw customers and payments. Every step is idempotent and the
    ``refresh_log`` entry is written last, so an interrupted run can be retried. Runs at or before
    the last logged run time are skipped.
    """
    spark, now, log_writer = (
        database.spark,
        as_utc(now),
        Writer(database["refresh_log"]),
    )
    if log_writer.note(_LAST_RUN_PROPERTY) and now <= as_utc(
        log_writer.note(_LAST_RUN_PROPERTY)
    ):
        return
    build_table(
        database["raw_orders"], extract.select("id", "user_id", "order_date", "status")
    )
    customers, orders, payments = (
        (
            database[view]
            if database[view].exists()
            else create_staging_view(database, view)
        )
        for view in STAGING_MODELS
    )

    def rebuild_mart() -> Row:
        build_table(
            order_mart, enrich_orders_with_payments(orders.read(), payments.read())
        )
        return order_mart.read().agg(F.count("*"), F.sum("amount")).first()

    def update_history() -> Row:
        spec = replace(
            ORDER_STATUS_SNAPSHOT,
            shards=estimate_shard_count(spark, database["raw_orders"].size()),
        )
        history = run_snapshot(
            database["order_history"], orders.read(), spec, now
        ).read()
        opened, closed = (
            F.col(name) == time_literal(now) for name in ("valid_from", "valid_to")
        )
        return (
            history.filter(opened | closed)
            .agg(F.count_if(opened), F.count_if(closed))
            .first()
        )

    def count_orphans() -> int:
        test = relationships(orders, "customer_id", customers, "customer_id")
        return run_tests([test]).first().failures

    totals, version_counts, orphan_count = run_concurrently(
        spark, [rebuild_mart, update_history, count_orphans]
    )
    log_entry = create_report_df(
        spark, [(now, *totals, *version_counts, orphan_count)], _RUN_LOG_SCHEMA
    )
    load_with(log_writer, log_entry, APPEND, {_LAST_RUN_PROPERTY: str(now)})


def refresh_log(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Refresh the warehouse from each order extract in sequence and return the run log."""
    database = database or Database.scratch(spark, "refresh")
    attach_source(database, data_dir, "raw_customers")
    attach_source(database, data_dir, "raw_payments")
    for now, extract in iter_batches(
        read_source(spark, data_dir, "order_extracts"), "extracted_at"
    ):
        refresh_shop(database, extract, now, database["mart_orders"])
    log_table = database["refresh_log"]
    return (
        log_table.read()
        if log_table.exists()
        else create_report_df(spark, [], _RUN_LOG_SCHEMA)
    )
