"""Reports on orders, payments, accounts and van visit locations."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import hash_value
from tablewright.operators.ordered import SortKey, concat_first_values, concat_values
from tablewright.operators.series import date_spine
from tablewright.quality.diff import compare_row_counts
from tablewright.session import materialize
from tablewright.shop.loads.visits import LOCATION_COLUMNS
from tablewright.shop.sources import read_source
from tablewright.skew import skew_join_aggregate
from tablewright.sources.deliveries import get_first_batch


def orders_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and buyers per day from the first order to the last, filling gaps with 0."""
    orders = read_source(spark, data_dir, "raw_orders").filter("order_date IS NOT NULL")
    first_day, last_day = orders.agg(F.min("order_date"), F.max("order_date")).first()
    end = datetime.combine(last_day, time.max) if last_day else None
    calendar = date_spine(spark, "day", first_day, end).selectExpr(
        "CAST(period_start AS DATE) AS date_day", "CAST(period_no AS INT) AS day_no"
    )
    daily_counts = orders.groupBy(F.col("order_date").alias("date_day")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("user_id").alias("buyer_count"),
    )
    return calendar.join(daily_counts, "date_day", "left").fillna(
        0, ["order_count", "buyer_count"]
    )


def customer_order_lists(
    spark: SparkSession, data_dir: str, recent_limit: int = 0, largest_limit: int = 3
) -> DataFrame:
    """Concatenate each customer's order IDs into two strings: newest first and largest first.

    The largest orders are ranked by absolute net amount, so large refunds also rank highly.
    A limit of 0 means no limit.
    """
    payments = read_source(spark, data_dir, "raw_payments")
    net_amounts = payments.groupBy(F.col("order_id").alias("id")).agg(
        F.sum(F.col("amount").cast("decimal(28,0)")).alias("net")
    )
    orders = (
        read_source(spark, data_dir, "raw_orders")
        .filter("user_id IS NOT NULL")
        .drop("status")
    )
    orders = materialize(
        skew_join_aggregate(orders, net_amounts, "id"), "orders_with_net"
    )

    by_recency = [
        SortKey("order_date", descending=True),
        SortKey("id", descending=True),
    ]
    by_amount = [SortKey("abs(zeroifnull(net))", descending=True), "id"]
    recent_orders = concat_first_values(
        orders, "user_id", "id", by_recency, recent_limit, "; ", "order_trail"
    )
    largest_orders = concat_first_values(
        orders, "user_id", "id", by_amount, largest_limit, "; ", "largest_orders"
    )
    order_counts = orders.groupBy("user_id").agg(F.count("id").alias("order_count"))
    return order_counts.join(recent_orders, "user_id").join(largest_orders, "user_id")


def payment_method_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each order's payment methods, sorted by payment ID."""
    return concat_values(
        read_source(spark, data_dir, "raw_payments").filter("order_id IS NOT NULL"),
        group="order_id",
        value="payment_method",
        order=["id", "payment_method"],
        name="methods",
        totals={"payment_count": F.count("*")},
    )


def account_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive display fields and hashed identifiers for each extracted account row."""
    return read_source(spark, data_dir, "profile_extracts").select(
        "id",
        "extracted_at",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.concat(F.lit("mailto:"), "email").alias("mail_link"),
        F.length("first_name").alias("name_length"),
        F.instr("email", "@").alias("at_position"),
        F.replace("ip_address", F.lit("."), F.lit("-")).alias("ip_dashed"),
        F.right("email", F.lit(4)).alias("email_tail"),
        hash_value("email").alias("email_hash"),
        hash_value("id").alias("id_hash"),
    )


def place_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location as present in the first visit batch, later batches, or both."""
    visits = read_source(spark, data_dir, "visit_batches")
    first_batch = get_first_batch(visits, "batch_no")
    later_visits = visits.filter(F.col("batch_no") > F.lit(first_batch.label))
    membership = (
        F.when(F.col("right_count") == 0, "first_only")
        .when(F.col("left_count") == 0, "later_only")
        .otherwise("both")
    )
    location_counts = compare_row_counts(
        first_batch.rows.select(*LOCATION_COLUMNS),
        later_visits.select(*LOCATION_COLUMNS),
    )
    return location_counts.select(*LOCATION_COLUMNS, membership.alias("membership"))
