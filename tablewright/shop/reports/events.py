"""Reports on the site's event log, which is heavily skewed towards the guest account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import count_true
from tablewright.operators.ordered import concat_first_values, add_row_numbers
from tablewright.shop.sources import read_source
from tablewright.skew import skew_semi_join, skew_anti_join


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, ignoring their load timestamp."""
    return read_source(spark, data_dir, "shop_events").drop("loaded_at").distinct()


def numbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to events, ordered by user and then by descending event time."""
    events = read_source(spark, data_dir, "shop_events").select(
        "user_id", "event_time", "id"
    )
    sort_keys = [
        F.asc_nulls_first("user_id"),
        F.desc_nulls_last("event_time"),
        F.asc("id"),
    ]
    return add_row_numbers(events, sort_keys)


def mobile_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mobile usage flag, mobile event count and an arbitrary event kind."""
    return (
        read_source(spark, data_dir, "shop_events")
        .groupBy("user_id")
        .agg(
            F.bool_or("is_mobile").alias("any_mobile"),
            count_true("is_mobile").alias("mobile_count"),
            F.any_value("kind").alias("some_kind"),
        )
    )


def first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each user's URL paths in event order, truncated at the fifth comma."""
    events = read_source(spark, data_dir, "shop_events")
    sort_keys = ["event_time", "id", "url_path"]
    return concat_first_values(
        events, "user_id", "url_path", sort_keys, limit=5, name="first_paths"
    )


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with search, cart or purchase activity in mid-January but no orders."""
    engaged_users = (
        read_source(spark, data_dir, "shop_events")
        .filter(
            "event_time BETWEEN TIMESTAMP_NTZ '2020-01-10' AND TIMESTAMP_NTZ '2020-01-20'"
        )
        .filter(
            "kind IN ('cart', 'purchase') AND amount IS NOT NULL OR url_path LIKE '/search%'"
        )
        .selectExpr("user_id AS id")
    )
    buyers = read_source(spark, data_dir, "raw_orders").selectExpr("user_id AS id")
    customers = read_source(spark, data_dir, "raw_customers")
    return skew_anti_join(skew_semi_join(customers, engaged_users, "id"), buyers, "id")
