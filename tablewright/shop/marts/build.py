"""Full warehouse build from CSV files, including data tests and the catalog."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.history import run_snapshot
from tablewright.operators.build import build_table
from tablewright.operators.seeds import load_seed
from tablewright.periods import TimeLike
from tablewright.quality.data_tests import run_tests
from tablewright.quality.profile import profile_catalog
from tablewright.session import run_concurrently
from tablewright.shop.histories.orders import ORDER_STATUS_SNAPSHOT
from tablewright.shop.marts.models import (
    enrich_customers_with_orders,
    enrich_orders_with_payments,
)
from tablewright.shop.marts.staging import STAGING_MODELS, create_staging_view
from tablewright.shop.marts.suite import build_data_tests
from tablewright.shop.sources import source_types
from tablewright.skew import skew_anti_join
from tablewright.sources.csv_files import CsvFiles
from tablewright.warehouse import Database, Relation
from tablewright.warehouse.layout import estimate_shard_count

_MONEY_COLUMNS = ("amount", "customer_lifetime_value")


def build_shop(
    spark: SparkSession,
    csv_folder: str,
    location: str,
    name: str = "shop",
    now: TimeLike | None = None,
) -> DataFrame:
    """Build the warehouse and return row counts and amount totals for its eight models.

    ``csv_folder`` contains the directories ``raw_customers``, ``raw_orders`` and ``raw_payments``.
    Two databases are written under ``location``: ``{name}_finance`` holds the order mart, and
    ``{name}`` holds the raw tables, staging views, customer mart, ``test_results``,
    ``order_history`` and ``catalog``. Test failures do not abort the build, and an interrupted
    build is safe to rerun.
    """
    main_db = Database.open(spark, name, f"{location}/{name}")
    finance_db = open_finance_database(spark, location, name)

    load_tasks = [
        partial(_load_and_stage, main_db, csv_folder, view) for view in STAGING_MODELS
    ]
    customers, orders, payments = views = run_concurrently(spark, load_tasks)
    order_mart = build_table(
        finance_db["mart_orders"],
        enrich_orders_with_payments(orders.read(), payments.read()),
    )
    customer_mart = build_table(
        main_db["mart_customers"],
        enrich_customers_with_orders(customers.read(), order_mart.read()),
    )

    raw_tables = [main_db[model.raw_table] for model in STAGING_MODELS.values()]
    models = [*raw_tables, *views, order_mart, customer_mart]
    tests = build_data_tests(main_db, customer_mart, order_mart)
    spec = replace(
        ORDER_STATUS_SNAPSHOT,
        shards=estimate_shard_count(spark, main_db["raw_orders"].size()),
    )
    run_concurrently(
        spark,
        [
            lambda: build_table(main_db["test_results"], run_tests(tests).coalesce(1)),
            lambda: run_snapshot(
                main_db["order_history"], _filter_unique_order_ids(orders), spec, now
            ),
            lambda: build_table(main_db["catalog"], profile_catalog(models)),
        ],
    )
    return reduce(DataFrame.union, map(_size, models))


def open_finance_database(spark: SparkSession, location: str, name: str) -> Database:
    """Open the order mart's database, kept separate so it can have its own consumers."""
    return Database.open(spark, f"{name}_finance", f"{location}/{name}_finance")


def _load_and_stage(database: Database, csv_folder: str, view: str) -> Relation:
    raw_table = STAGING_MODELS[view].raw_table
    csv_files = CsvFiles(f"{csv_folder}/{raw_table}")
    column_types = source_types(raw_table)
    load_seed(database[raw_table], csv_files, column_types, full_refresh=True)
    return create_staging_view(database, view)


def _filter_unique_order_ids(orders: Relation) -> DataFrame:
    """Return the orders whose ``order_id`` is non-null and occurs exactly once."""
    df = orders.read().filter("order_id IS NOT NULL")
    return skew_anti_join(
        df, df.groupBy("order_id").count().filter("count > 1"), "order_id"
    )


def _size(model: Relation) -> DataFrame:
    df = model.read()
    amount_col = next(
        (F.col(name) for name in _MONEY_COLUMNS if name in df.columns), F.lit(None)
    )
    return df.select(
        F.lit(model.name).alias("relation_name"),
        F.lit(model.kind()).alias("kind"),
        F.count("*").alias("row_count"),
        F.sum(amount_col.cast("decimal(38,2)")).alias("amount_total"),
    )
