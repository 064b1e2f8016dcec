"""Reports that clean customer-entered subscription fields and derive delivery schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import (
    bool_to_text,
    date_add,
    date_diff,
    period_last_day,
    period_start,
    safe_cast,
    split_part,
)
from tablewright.operators.series import expand_series
from tablewright.shop.sources import read_source

DELIVERY_UNITS = ("hour", "day", "week", "month", "year")


def subscription_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's renewal text, interval unit (default month) and term status."""
    start, end = F.col("from_time"), F.col("to_time")
    term_status = (
        F.when(end.isNull(), "open").when(end < start, "reversed").otherwise("closed")
    )
    return read_source(spark, data_dir, "subscriptions").select(
        "id",
        bool_to_text("auto_renew").alias("renew_text"),
        F.coalesce(F.nullif("interval_unit", F.lit("")), F.lit("month")).alias(
            "unit_or_default"
        ),
        term_status.alias("term"),
        start.eqNullSafe(end).alias("same_times"),
    )


def typed_form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seats, price, trial and signup date form fields. Invalid values become null."""
    return read_source(spark, data_dir, "subscriptions").select(
        "id",
        safe_cast("seats_text", "int").alias("seats"),
        safe_cast("price_text", "decimal(12,2)").alias("price"),
        safe_cast("trial_text", "boolean").alias("trial"),
        safe_cast("signup_text", "date").alias("signup_date"),
    )


def leading_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each subscription's first three tags, using its ``split_on`` delimiter."""
    tags = [
        split_part("tag_list", F.col("split_on"), n).alias(f"piece_{n}")
        for n in (1, 2, 3)
    ]
    return read_source(spark, data_dir, "subscriptions").select("id", *tags)


def subscription_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subscription's duration in whole units, from seconds to years."""
    units = ("second", "minute", "hour", "day", "week", "month", "year")
    durations = [
        date_diff(unit, "from_time", "to_time").alias(f"diff_{unit}s") for unit in units
    ]
    return read_source(spark, data_dir, "subscriptions").select("id", *durations)


def starting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, day, month, quarter and year in which each subscription started."""
    units = ("month", "quarter", "year")
    return read_source(spark, data_dir, "subscriptions").select(
        "id",
        period_start("hour", "from_time").alias("hour_start"),
        *(
            period_start(u, "from_time").cast("date").alias(f"{u}_start")
            for u in ("day", *units)
        ),
        *(period_last_day(unit, "from_time").alias(f"{unit}_end") for unit in units),
    )


def next_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp one interval after each subscription's start."""
    subscriptions = read_source(spark, data_dir, "subscriptions")
    return subscriptions.select(
        "id", _add_intervals_to_start(F.lit(1)).alias("next_time")
    )


def delivery_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each subscription into one row per delivery, with its cycle number and due time."""
    cycles = expand_series(
        read_source(spark, data_dir, "subscriptions"), "cycles", "cycle_no"
    )
    cycle_no = F.col("cycle_no")
    return cycles.select(
        "id",
        cycle_no.cast("int"),
        _add_intervals_to_start(cycle_no - 1).alias("due_at"),
    )


def _add_intervals_to_start(count: Column) -> Column:
    """Add ``count`` intervals to ``from_time``.

    Always offsetting from the start prevents dates from drifting earlier after a short month.
    """
    unit = F.col("interval_unit")
    valid_unit = F.when(unit.isin(*DELIVERY_UNITS), unit)
    return date_add(valid_unit, count * F.col("interval_length"), "from_time")
