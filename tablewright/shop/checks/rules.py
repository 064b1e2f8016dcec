"""Data quality rules for the shop's sources, and jobs that report violations."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import ConstraintViolationError, SchemaMismatchError
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.operators.maintenance import update_where
from tablewright.quality.constraints import (
    CheckConstraint,
    ForeignKey,
    count_violations,
)
from tablewright.quality.contracts import Contract
from tablewright.quality.conversions import Conversion, store_converted
from tablewright.quality.data_tests import (
    DataTest,
    accepted_values,
    not_null,
    relationships,
    run_tests,
    unique,
)
from tablewright.quality.keys import Key, find_key_violations
from tablewright.session import create_report_df
from tablewright.shop.marts.models import PAYMENT_METHODS
from tablewright.shop.sources import SCHEMAS, attach_source, read_source, source_inputs
from tablewright.sources.deliveries import get_first_batch
from tablewright.warehouse import Database, Layout, Relation

logger = logging.getLogger(__name__)

EVENT_KINDS = ("view", "search", "cart", "login", "purchase", "probe")

ORDER_KEYS = (
    Key("primary_key", ["id", "user_id"], primary=True),
    Key("unique_key", "id"),
)

STRICT_ORDER_CONTRACT = Contract(
    "id BIGINT NOT NULL, user_id BIGINT, order_date DATE, status STRING NOT NULL",
    primary_key=["id", "user_id"],
)

DELIVERY_CONSTRAINTS = (
    CheckConstraint("id_positive", "id > 0"),
    CheckConstraint("items_positive", "item_count > 0"),
    CheckConstraint("date_not_future", "order_date <= CAST(loaded_at AS DATE)"),
    ForeignKey("user_exists", "user_id", parent="raw_customers", parent_columns="id"),
)

EVENT_CONVERSIONS = (
    Conversion("payload", "json"),
    Conversion("amount", "smallint", stored_as="amount_smallint"),
    Conversion("amount", "decimal(18,4)", stored_as="amount_decimal"),
    Conversion("is_mobile", "tinyint"),
    Conversion("event_time", "date"),
)


def event_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the event log, store the failures and return each failing value with its row count."""
    sources_db = Database.scratch(spark, "sources")
    failures_db = Database.scratch(spark, "failures")
    events = attach_source(sources_db, data_dir, "shop_events")
    customers = attach_source(sources_db, data_dir, "raw_customers")
    not_null_test = not_null(events, "event_time", store_as="view")
    value_tests = [
        unique(events, "id", store_as="table"),
        accepted_values(events, "kind", EVENT_KINDS, store_as="table"),
        relationships(events, "user_id", customers, "id", store_as="table"),
    ]
    run_tests([not_null_test, *value_tests], failures_db)

    failures_by_test = {
        test.name: failures_db[test.full_name].read() for test in value_tests
    }
    failures_by_test[not_null_test.name] = (
        failures_db[not_null_test.full_name]
        .read()
        .groupBy(F.col("event_time").alias("value"))
        .agg(F.count("*").alias("row_count"))
    )
    failing_value = F.col("value").cast("string").alias("failing_value")
    reports = [
        df.select(F.lit(name).alias("test_name"), failing_value, "row_count")
        for name, df in failures_by_test.items()
    ]
    return reduce(DataFrame.union, reports)


def unexplained_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment total is negative or differs from the sum over known methods."""
    database = Database.scratch(spark, "failures")
    payments = attach_source(database, data_dir, "raw_payments")
    order_ids_df = (
        read_source(spark, data_dir, "raw_orders")
        .selectExpr("id AS order_id")
        .distinct()
    )
    known_amount = F.when(
        F.col("payment_method").isin(*PAYMENT_METHODS), F.col("amount")
    ).otherwise(0)
    failures_df = (
        payments.read()
        .filter("amount IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("total_cents"),
            F.sum(known_amount).alias("known_cents"),
        )
        .filter("total_cents < 0 OR total_cents != known_cents")
        .join(order_ids_df, "order_id")
    )
    test = DataTest("totals_explained", payments, failures_df, store_as="table")
    run_tests([test], database)
    return database[test.full_name].read()


def validate_order_models(
    table: Relation, models: Mapping[str, DataFrame]
) -> DataFrame:
    """Try to build ``table`` from each candidate model in order, enforcing the orders contract.

    Returns one row per model: whether it was accepted, any mismatched columns, and the table's
    resulting columns and row count.
    """
    report_rows = []
    for name, model_df in models.items():
        try:
            build_table(table, model_df, contract=Contract(SCHEMAS["raw_orders"]))
            mismatches = []
        except SchemaMismatchError as error:
            mismatches = error.columns
        table_state = (
            (",".join(table.read().columns), table.read().count())
            if table.exists()
            else ("", 0)
        )
        report_rows.append((name, not mismatches, ",".join(mismatches), *table_state))
    schema = (
        "model_name STRING, accepted BOOLEAN, mismatches STRING, stored_columns STRING, "
        "stored_rows BIGINT"
    )
    return create_report_df(table.spark, report_rows, schema)


def audit_changes(
    table: Relation, changes: Sequence[Callable[[Relation], object]]
) -> DataFrame:
    """Try each change in order and audit the table's declared keys after each attempt.

    Returns one row per change: whether the contract accepted it, the number of violating rows, the
    table's resulting row count, and how many stored rows violate the primary and unique keys.
    """
    report_rows = []
    for step_no, change in enumerate(changes, start=1):
        try:
            change(table)
            accepted, violating_rows = True, 0
        except ConstraintViolationError as error:
            logger.warning("%s refused change %d: %s", table, step_no, error)
            accepted, violating_rows = False, error.rows
        by_constraint = find_key_violations(
            table.read(), table.describe().keys
        ).groupBy("constraint_name")
        violations = dict(by_constraint.sum("row_count").collect())
        audit_counts = (
            table.read().count(),
            violations.get("primary_key", 0),
            violations.get("unique_key", 0),
        )
        report_rows.append((step_no, accepted, violating_rows, *audit_counts))
    schema = (
        "step_no INT, accepted BOOLEAN, violating_rows BIGINT, stored_rows BIGINT, "
        "primary_violations BIGINT, unique_violations BIGINT"
    )
    return create_report_df(table.spark, report_rows, schema)


def guarded_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build orders with a contract, then audit loads and updates against the stored contract."""
    batches_df = read_source(spark, data_dir, "order_batches")
    first_batch_no, initial_df = get_first_batch(batches_df, "batch_no")
    incremental_df = batches_df.filter(F.col("batch_no") != F.lit(first_batch_no))
    contract = STRICT_ORDER_CONTRACT
    layout = Layout(primary_key="id", unique_key="id")
    initial_df, incremental_df = (
        df.select(contract.schema.names) for df in (initial_df, incremental_df)
    )
    changes = [
        lambda table: build_table(
            table, contract.satisfying(initial_df), layout, contract
        ),
        lambda table: load_batch(table, incremental_df),
        lambda table: load_batch(
            table, contract.satisfying(incremental_df), LoadConfig(DeleteByKey("id"))
        ),
        lambda table: update_where(table, {"status": "NULL"}, "status = 'returned'"),
        lambda table: update_where(table, {"user_id": "NULL"}, "status = 'returned'"),
    ]
    return audit_changes(Database.scratch(spark, "guarded")["orders"], changes)


def order_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that violate the declared but unenforced keys of the raw orders."""
    return find_key_violations(read_source(spark, data_dir, "raw_orders"), ORDER_KEYS)


def delivery_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each declared constraint per order batch."""
    inputs = source_inputs(spark, data_dir)
    return count_violations(
        inputs["order_batches"], DELIVERY_CONSTRAINTS, inputs, by="batch_no"
    )


def event_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event columns that fully convert to a stricter type, and report on each attempt."""
    table = Database.scratch(spark, "converted")["events"]
    events_df = read_source(spark, data_dir, "shop_events")
    return store_converted(table, events_df, EVENT_CONVERSIONS, keep="id")
