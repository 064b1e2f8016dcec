"""Incremental loads of the order batches, which arrive every two weeks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.audit import AuditTrail
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import (
    LoadConfig,
    load_valid_batches,
    load_batch,
    load_pending_batches,
    load_with_summary,
    run_incremental,
)
from tablewright.quality.contracts import Contract
from tablewright.shop.sources import read_source, build_sharded_layout
from tablewright.skew import skew_anti_join
from tablewright.sources.deliveries import iter_batches, get_first_batch
from tablewright.warehouse import Database, Partitioning

ORDER_COLUMNS = ("id", "user_id", "order_date", "status", "batch_no")
UPSERT_BY_ID = LoadConfig(DeleteByKey("id"))
MONTHLY_PARTITIONING = Partitioning.by_time("order_date", "month")
ORDER_CONTRACT = Contract(
    "id BIGINT NOT NULL, user_id BIGINT, order_date DATE, status STRING, batch_no INT"
)


def current_orders(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Upsert each pending batch into the orders table by id.

    Each batch touches every month, so the table is sharded by id instead of partitioned by date.
    """
    database = database or Database.scratch(spark, "loads")
    table = database["orders"]
    orders = _read_order_batches(spark, data_dir)
    return load_pending_batches(
        table, orders, "batch_no", _build_sharded_upsert(spark, data_dir)
    ).read()


def orders_with_settled_rows_kept(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Like ``current_orders``, but retain rows for returned or old orders alongside their updates.

    The date predicate also prunes earlier monthly partitions, so they are not scanned or rewritten.
    """
    database = database or Database.scratch(spark, "loads")
    delete_unsettled = DeleteByKey(
        "id", predicates=["order_date >= DATE '2019-10-01'", "status != 'returned'"]
    )
    table = database["order_ledger"]
    orders = _read_order_batches(spark, data_dir)
    layout = build_sharded_layout(
        spark, data_dir, "order_batches", "id", MONTHLY_PARTITIONING
    )
    return load_pending_batches(
        table, orders, "batch_no", LoadConfig(delete_unsettled, layout=layout)
    ).read()


def orders_with_required_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``current_orders``, but reject an entire batch if any row has a null id."""
    orders = _read_order_batches(spark, data_dir)
    table = Database.scratch(spark, "loads")["orders"]
    build_table(
        table,
        orders.limit(0),
        _build_sharded_upsert(spark, data_dir).layout,
        ORDER_CONTRACT,
    )
    batches = [batch for _, batch in iter_batches(orders, "batch_no")]
    return load_valid_batches(table, batches, UPSERT_BY_ID).read()


def unseen_orders(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return the rows in ``batch`` with a non-null id that is not already in ``stored``."""
    orders_with_id = batch.filter("id IS NOT NULL")
    return (
        orders_with_id
        if stored is None
        else skew_anti_join(orders_with_id, stored, "id")
    )


def first_seen_orders(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Keep each order as first received by appending only ids that are not already in the table."""
    database = database or Database.scratch(spark, "loads")
    table = database["first_seen_orders"]
    for _, batch in iter_batches(
        _read_order_batches(spark, data_dir), "batch_no", at_least_one=True
    ):
        run_incremental(table, partial(unseen_orders, batch))
    return table.read()


def channel_orders(batches: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return orders with a non-null channel from batches newer than the last one loaded."""
    orders = batches.filter("channel IS NOT NULL").select(
        "id", "status", "channel", "batch_no"
    )
    last_batch_no = None if stored is None else stored.agg(F.max("batch_no")).first()[0]
    return (
        orders
        if last_batch_no is None
        else orders.filter(F.col("batch_no") > last_batch_no)
    )


def refreshed_channel_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a table with no channel column to the ``channel_orders`` model via a full refresh."""
    batches = read_source(spark, data_dir, "order_batches")
    table = Database.scratch(spark, "loads")["channel_orders"]
    legacy_orders = get_first_batch(batches, "batch_no").rows.select(
        "id", "status", "batch_no"
    )
    load_batch(table, legacy_orders, UPSERT_BY_ID)
    return run_incremental(
        table, partial(channel_orders, batches), UPSERT_BY_ID, full_refresh=True
    ).read()


def summarize_by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate order count, first and latest order dates, and total items per customer."""
    return orders.groupBy("user_id").agg(
        F.count_distinct("id").alias("order_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.sum("item_count").alias("item_total"),
    )


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an order summary incrementally, recomputing only each batch's affected customers."""
    database = Database.scratch(spark, "loads")
    orders = database["orders"]
    summary = database["customer_summary"]
    batches = read_source(spark, data_dir, "order_batches")
    upsert_config = _build_sharded_upsert(spark, data_dir)
    summary_layout = build_sharded_layout(spark, data_dir, "order_batches", "user_id")
    for _, batch in iter_batches(batches, "batch_no", at_least_one=True):
        load_with_summary(
            orders,
            batch,
            upsert_config,
            summary,
            "user_id",
            summarize_by_customer,
            summary_layout,
        )
    return summary.read()


def order_load_audit(
    spark: SparkSession,
    data_dir: str,
    run_started_at: str = "2020-01-29T14:00:00+02:00",
) -> DataFrame:
    """Load the batches with audit logging and return the start and end entries for each batch."""
    database = Database.scratch(spark, "loads")
    audit = AuditTrail(database["load_audit"], "batch_no INT", run_started_at)
    upsert_config = _build_sharded_upsert(spark, data_dir)
    for batch_no, batch in iter_batches(
        _read_order_batches(spark, data_dir), "batch_no"
    ):
        audit.load_batch(database["orders"], batch, upsert_config, labels=[batch_no])
    return audit.entries().select(
        "batch_no",
        "phase",
        "target_rows",
        "rows_deleted",
        "rows_inserted",
        "run_started_at",
    )


def _read_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_batches").select(*ORDER_COLUMNS)


def _build_sharded_upsert(spark: SparkSession, data_dir: str) -> LoadConfig:
    return LoadConfig(
        DeleteByKey("id"),
        layout=build_sharded_layout(spark, data_dir, "order_batches", "id"),
    )
