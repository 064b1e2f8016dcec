"""Data tests for the staging views and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.build import build_table
from tablewright.quality.data_tests import (
    DataTest,
    accepted_values,
    not_null,
    relationships,
    run_tests,
    unique,
)
from tablewright.shop.marts.models import (
    ORDER_STATUSES,
    PAYMENT_METHODS,
    enrich_customers_with_orders,
    enrich_orders_with_payments,
    stage_sources,
)
from tablewright.shop.marts.staging import STAGING_MODELS
from tablewright.warehouse import Database, Relation


def build_data_tests(
    staging_db: Database, customers: Relation, orders: Relation
) -> list[DataTest]:
    """Return the data tests for the views in ``staging_db`` and the customer and order marts."""
    primary_keys = {
        staging_db["stg_customers"]: "customer_id",
        staging_db["stg_orders"]: "order_id",
        staging_db["stg_payments"]: "payment_id",
        customers: "customer_id",
        orders: "order_id",
    }
    amount_columns = ["amount", *(f"{method}_amount" for method in PAYMENT_METHODS)]
    return [
        *(unique(model, column) for model, column in primary_keys.items()),
        *(not_null(model, column) for model, column in primary_keys.items()),
        accepted_values(staging_db["stg_orders"], "status", ORDER_STATUSES),
        accepted_values(staging_db["stg_payments"], "payment_method", PAYMENT_METHODS),
        accepted_values(orders, "status", ORDER_STATUSES),
        relationships(orders, "customer_id", customers, "customer_id"),
        *(not_null(orders, column) for column in ["customer_id", *amount_columns]),
    ]


def shop_test_report(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the staging views and marts, run their tests, then save and return the report."""
    database = database or Database.scratch(spark, "tested")
    customers, orders, payments = stage_sources(database, data_dir, STAGING_MODELS)
    order_mart = build_table(
        database["mart_orders"], enrich_orders_with_payments(orders, payments)
    )
    customer_mart = build_table(
        database["mart_customers"],
        enrich_customers_with_orders(customers, order_mart.read()),
    )
    report = run_tests(build_data_tests(database, customer_mart, order_mart))
    return build_table(database["test_results"], report.coalesce(1)).read()
