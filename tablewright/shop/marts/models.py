"""Order and customer marts.

Both aggregate before joining to avoid fan-out and task skew from orders with many payments and
from the guest account, which places a large share of all orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import sum_for_category
from tablewright.operators.build import build_table
from tablewright.shop.marts.staging import STAGING_MODELS, create_staging_view
from tablewright.shop.sources import attach_source
from tablewright.skew import skew_join_aggregate
from tablewright.warehouse import Database

# Accepted values for payment method and order status.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")


def enrich_orders_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's amount paid per accepted method and in total (null if no payments)."""
    method_totals = {
        f"{method}_amount": sum_for_category("amount", "payment_method", method)
        for method in PAYMENT_METHODS
    }
    payment_totals = payments.groupBy("order_id").agg(
        *(total.alias(name) for name, total in method_totals.items()),
        F.sum("amount").alias("amount"),
    )
    return skew_join_aggregate(orders, payment_totals, "order_id")


def enrich_customers_with_orders(
    customers: DataFrame, enriched_orders: DataFrame
) -> DataFrame:
    """Add each customer's order date range, order count and lifetime value (null if no orders)."""
    order_stats = enriched_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        F.sum("amount").alias("customer_lifetime_value"),
    )
    return skew_join_aggregate(customers, order_stats, "customer_id")


def stage_sources(
    database: Database, data_dir: str, views: Iterable[str]
) -> list[DataFrame]:
    """Create staging views directly over the source files and return a DataFrame for each."""
    staged_dfs = []
    for view in views:
        attach_source(database, data_dir, STAGING_MODELS[view].raw_table)
        staged_dfs.append(create_staging_view(database, view).read())
    return staged_dfs


def order_mart(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the ``mart_orders`` table and return its contents."""
    database = database or Database.scratch(spark, "marts")
    orders, payments = stage_sources(database, data_dir, ["stg_orders", "stg_payments"])
    return build_table(
        database["mart_orders"], enrich_orders_with_payments(orders, payments)
    ).read()


def customer_mart(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the ``mart_customers`` table and return its contents."""
    database = database or Database.scratch(spark, "marts")
    customers, orders, payments = stage_sources(database, data_dir, STAGING_MODELS)
    mart = enrich_customers_with_orders(
        customers, enrich_orders_with_payments(orders, payments)
    )
    return build_table(database["mart_customers"], mart).read()
