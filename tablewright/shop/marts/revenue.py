"""Revenue and payment fee marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import current_utc, period_start
from tablewright.operators.build import build_table
from tablewright.operators.microbatch import MicrobatchModel, backfill
from tablewright.periods import TimeLike
from tablewright.plans import Inputs
from tablewright.quality.contracts import Contract
from tablewright.shop.sources import source_inputs
from tablewright.skew import skew_join_aggregate
from tablewright.warehouse import Database

FEES_CONTRACT = Contract("""
    payment_method STRING NOT NULL,
    method_group STRING,
    payment_count BIGINT NOT NULL COMMENT 'Payments with a positive amount',
    charged_cents BIGINT NOT NULL,
    fee_cents DECIMAL(38, 4) COMMENT 'Null if the method has no agreed fee',
    built_at TIMESTAMP_NTZ NOT NULL COMMENT 'UTC'
    """)


def revenue_by_month_and_status(inputs: Inputs) -> DataFrame:
    """Aggregate order count and amount paid by order month and status."""
    payments_by_order = inputs["raw_payments"].groupBy(F.col("order_id").alias("id"))
    return (
        skew_join_aggregate(
            inputs["raw_orders"],
            payments_by_order.agg(F.sum("amount").alias("cents")),
            "id",
        )
        .groupBy(
            period_start("month", "order_date").cast("date").alias("order_month"),
            "status",
        )
        .agg(F.count("*").alias("order_count"), F.sum("cents").alias("paid_cents"))
    )


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    begin: TimeLike = "2018-07-01",
    end: TimeLike = "2020-02-01",
    database: Database | None = None,
) -> DataFrame:
    """Backfill revenue in monthly microbatches, 12 per job. Any month can be restated later.

    Payments have no event time column, so each microbatch of orders joins against all payments.
    """
    database = database or Database.scratch(spark, "marts")
    model = MicrobatchModel(
        revenue_by_month_and_status, "order_month", "month", slices_per_job=12
    )
    table = database["monthly_revenue"]
    backfill(table, model, source_inputs(spark, data_dir), begin, end)
    return table.read()


def payment_fees(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build a documented, timestamped table of charges and fees per known payment method."""
    database = database or Database.scratch(spark, "marts")
    inputs = source_inputs(spark, data_dir)
    charges_by_method = (
        inputs["raw_payments"]
        .filter("amount > 0")
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("payment_count"), F.sum("amount").alias("charged_cents")
        )
    )
    fee_cents = F.expr("CAST(charged_cents * 0.0001 * fee_bps AS DECIMAL(38, 4))")
    fees = (
        inputs["payment_methods"]
        .join(charges_by_method, "payment_method", "left")
        .fillna(0, ["payment_count", "charged_cents"])
        .withColumns({"fee_cents": fee_cents, "built_at": current_utc()})
        .drop("fee_bps")
    )
    table = database["payment_fees"]
    return build_table(table, fees, contract=FEES_CONTRACT).read().drop("built_at")
