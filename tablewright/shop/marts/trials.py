"""Low-cost model runs: time-window samples, dry runs, previews and ephemeral models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.build import build_table, build_view
from tablewright.periods import TimeRange
from tablewright.plans import Inputs, preview
from tablewright.quality.profile import profile_catalog
from tablewright.shop.sources import attach_source, source_inputs
from tablewright.warehouse import Database

SAMPLE_WINDOW = TimeRange("2020-01-26", "2020-01-29")


def customer_activity(inputs: Inputs) -> DataFrame:
    """Count events and orders per known customer, omitting customers with neither."""
    events = inputs["shop_events"].selectExpr(
        "user_id AS customer_id", "true AS is_event"
    )
    orders = inputs["raw_orders"].selectExpr(
        "user_id AS customer_id", "false AS is_event"
    )
    customer_ids = inputs["raw_customers"].selectExpr("id AS customer_id").distinct()
    return (
        events.union(orders)
        .groupBy("customer_id")
        .agg(
            F.count_if("is_event").alias("event_count"),
            F.count_if(~F.col("is_event")).alias("order_count"),
        )
        .join(customer_ids, "customer_id")
    )


def payment_details(inputs: Inputs) -> DataFrame:
    """Join each payment to its order date and the customer's first name."""
    orders = inputs["raw_orders"].withColumnRenamed("id", "order_id")
    return (
        orders.join(inputs["raw_payments"], "order_id")
        .join(inputs["raw_customers"].withColumnRenamed("id", "user_id"), "user_id")
        .select("order_id", "order_date", "first_name", "payment_method", "amount")
    )


def order_totals(inputs: Inputs) -> DataFrame:
    """Return the total paid and payment count per order, highest total first."""
    return (
        inputs["raw_payments"]
        .filter("order_id IS NOT NULL AND amount IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("total_cents"), F.count("*").alias("payment_count"))
        .orderBy(F.desc("total_cents"), "order_id")
    )


def recent_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``customer_activity`` from a three-day sample of events and orders."""
    sample_df = customer_activity(source_inputs(spark, data_dir).within(SAMPLE_WINDOW))
    return build_table(
        Database.scratch(spark, "sample")["customer_activity"], sample_df
    ).read()


def payment_details_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``payment_details`` on empty inputs and return the table's column metadata."""
    empty_df = payment_details(source_inputs(spark, data_dir).emptied())
    table = build_table(Database.scratch(spark, "dry_run")["payment_details"], empty_df)
    catalog = profile_catalog([table])
    return catalog.select("column_name", "column_index", "column_type", "row_count")


def best_paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 100 rows of ``order_totals``."""
    return preview(order_totals, source_inputs(spark, data_dir), limit=100)


def accounts_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a view of account rows with gender Male or Female, using two inlined CTEs."""
    database = Database.scratch(spark, "inlined")
    extracts = attach_source(database, data_dir, "profile_extracts")
    ctes = {"base": f"SELECT * FROM {extracts}", "base_copy": "SELECT * FROM base"}
    query = """
        SELECT id, email, gender, extracted_at FROM base WHERE gender = 'Male'
        UNION ALL
        SELECT id, email, gender, extracted_at FROM base_copy WHERE gender = 'Female'
    """
    return build_view(database["accounts_with_gender"], query, ctes).read()
