"""Staging views that rename raw columns and convert amounts from cents to currency units."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.columns import is_false_or_null
from tablewright.operators.build import build_table, build_view
from tablewright.operators.incremental import load_batch
from tablewright.quality.contracts import Contract
from tablewright.shop.sources import read_source
from tablewright.warehouse import Database, Relation


class StagingModel(NamedTuple):
    raw_table: str
    select_list: str
    contract: Contract


STAGING_MODELS = {
    "stg_customers": StagingModel(
        "raw_customers",
        "id AS customer_id, first_name, last_name",
        Contract("customer_id BIGINT, first_name STRING, last_name STRING"),
    ),
    "stg_orders": StagingModel(
        "raw_orders",
        "id AS order_id, user_id AS customer_id, order_date, status",
        Contract("order_id BIGINT, customer_id BIGINT, order_date DATE, status STRING"),
    ),
    "stg_payments": StagingModel(
        "raw_payments",
        "id AS payment_id, order_id, payment_method, (amount * 0.01)::DECIMAL(38, 2) AS amount",
        Contract(
            "payment_id BIGINT, order_id BIGINT, payment_method STRING, amount DECIMAL(38,2)"
        ),
    ),
}


def create_staging_view(database: Database, name: str) -> Relation:
    """Create the staging view ``name`` over its raw table in the same database."""
    model = STAGING_MODELS[name]
    query = f"SELECT {model.select_list} FROM {database[model.raw_table]}"
    return build_view(database[name], query, contract=model.contract)


def staged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments, read through their staging view.

    The view is created while the raw table contains only charges. Because it is not materialized,
    it automatically reflects the refunds and other rows loaded afterwards.
    """
    database = Database.scratch(spark, "staging")
    payments = read_source(spark, data_dir, "raw_payments")
    is_charge = F.col("amount") > 0
    raw_table = build_table(database["raw_payments"], payments.filter(is_charge))
    view = create_staging_view(database, "stg_payments")
    load_batch(raw_table, payments.filter(is_false_or_null(is_charge)))
    return view.read()
