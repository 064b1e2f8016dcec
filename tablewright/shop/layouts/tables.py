"""Sharded, sorted, indexed, collated and replicated tables, each with the query it supports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.build import build_table
from tablewright.operators.joins import join_replicated, join_sharded
from tablewright.session import run_concurrently
from tablewright.shop.sources import read_source, estimate_source_shards
from tablewright.warehouse import Database, Index, Layout, Relation


def order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard orders and payments identically by order id, then join the tables without a shuffle."""
    make_layout = partial(
        Layout, shards=estimate_source_shards(spark, data_dir, "raw_payments")
    )
    orders, payments = run_concurrently(
        spark,
        [
            partial(
                _build_source_table,
                spark,
                data_dir,
                "raw_orders",
                make_layout(shard_key="id"),
            ),
            partial(
                _build_source_table,
                spark,
                data_dir,
                "raw_payments",
                make_layout(shard_key="order_id"),
            ),
        ],
    )
    return join_sharded(orders, payments).selectExpr(
        "order_id",
        "user_id",
        "status",
        "right.id AS payment_id",
        "amount AS amount_cents",
    )


def orders_sorted_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders sorted by status to enable file skipping for status filters."""
    return _build_source_table(
        spark, data_dir, "raw_orders", Layout(sort_key="status")
    ).read()


def indexed_order_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index orders by date and by status, then run a date range lookup and a status lookup."""
    indexes = [Index(["order_date", "id"]), Index("status", kind="hash")]
    orders = _build_source_table(
        spark, data_dir, "raw_orders", Layout(indexes=indexes)
    ).read()
    sale_week_orders = orders.filter(
        "order_date BETWEEN DATE '2019-11-25' AND DATE '2019-12-02'"
    )
    pending_returns = orders.filter("status = 'return_pending'")
    return sale_week_orders.selectExpr("'date_range' AS lookup", "*").union(
        pending_returns.selectExpr("'status' AS lookup", "*")
    )


def orders_by_caseless_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and distinct spellings per status, using a case-insensitive collation."""
    orders = _build_source_table(
        spark, data_dir, "raw_orders", Layout(collation="UTF8_LCASE")
    )
    return _aggregate_spellings(orders.read(), "status").select(
        F.lower("spelling").alias("status_key"),
        F.col("rows").alias("order_count"),
        "spellings",
    )


def customers_by_similar_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by first name, using a case- and accent-insensitive collation.

    Each group is labelled with its first spelling in code point order.
    """
    customers = _build_source_table(
        spark, data_dir, "raw_customers", Layout(collation="UNICODE_CI_AI")
    )
    return _aggregate_spellings(customers.read(), "first_name").selectExpr(
        "spelling AS first_name", "rows AS customer_count", "spellings"
    )


def payments_with_method_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich payments with their method's group and fee from a replicated lookup table."""
    methods = _build_source_table(
        spark, data_dir, "payment_methods", Layout(replicated=True)
    )
    payments = read_source(spark, data_dir, "raw_payments")
    return join_replicated(payments, methods, "payment_method").selectExpr(
        "id AS payment_id",
        "order_id",
        "payment_method",
        "amount AS amount_cents",
        "method_group",
        "fee_bps",
    )


def _build_source_table(
    spark: SparkSession, data_dir: str, source: str, layout: Layout
) -> Relation:
    table = Database.scratch(spark, "layouts")[source]
    return build_table(table, read_source(spark, data_dir, source), layout)


def _aggregate_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return the minimum spelling, row count and distinct spelling count per collated value."""
    binary_collated = F.collate(column, "UTF8_BINARY")
    return df.groupBy(column).agg(
        F.min(binary_collated).alias("spelling"),
        F.count("*").alias("rows"),
        F.count_distinct(binary_collated).alias("spellings"),
    )
