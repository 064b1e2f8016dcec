"""Recurring reports on externally managed data: an event directory and entire databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.build import build_table, build_view
from tablewright.operators.incremental import load_batch
from tablewright.quality.data_tests import not_null, relationships, run_tests
from tablewright.quality.profile import compare_databases
from tablewright.session import run_concurrently
from tablewright.shop.sources import SCHEMAS
from tablewright.skew import skew_join_aggregate
from tablewright.sources.external import register_source
from tablewright.warehouse import Database, Relation

EVENT_PARTITIONS = ("load_day", "is_mobile")


def report_on_event_folder(
    database: Database, folder: str, customers: Relation, run_no: int
) -> DataFrame:
    """Stage, test and summarize the events currently in ``folder``; return reports for all runs.

    The folder is partitioned by ``EVENT_PARTITIONS``, and its owner may add or remove files
    between runs. Each run appends to ``event_tests`` and ``event_reports``; the writes are
    idempotent per ``run_no``. The first run creates the ``stg_events`` view.
    """
    source = register_source(
        database["events"], folder, f"{SCHEMAS['shop_events']}, load_day DATE"
    )
    staged = database["stg_events"]
    if not staged.exists():
        build_view(staged, f"SELECT * EXCEPT (payload) FROM {source}")
    tests = [
        not_null(staged, "event_time"),
        relationships(staged, "user_id", customers, "id"),
    ]

    def append_results(table_name: str, df: DataFrame) -> Relation:
        batch = df.select(F.lit(run_no).alias("run_no"), "*")
        return load_batch(database[table_name], batch, batch_id=str(run_no))

    _, reports = run_concurrently(
        database.spark,
        [
            lambda: append_results("event_tests", run_tests(tests)),
            lambda: append_results(
                "event_reports",
                _summarize_by_partition(staged.read(), customers.read()),
            ),
        ],
    )
    return reports.read()


def catalog_databases(
    catalog: Relation, databases: Mapping[str, Database]
) -> DataFrame:
    """Write every column of the labelled databases, and any differences, to ``catalog``."""
    return build_table(catalog, compare_databases(databases).drop("null_count")).read()


def _summarize_by_partition(events: DataFrame, customers: DataFrame) -> DataFrame:
    known_users = customers.selectExpr("id AS user_id", "true AS is_known").distinct()
    return (
        skew_join_aggregate(events, known_users, "user_id")
        .groupBy(*EVENT_PARTITIONS)
        .agg(
            F.count("*").alias("row_count"),
            F.max("loaded_at").alias("max_loaded_at"),
            F.expr("count_if(event_time IS NULL) AS missing_times"),
            F.expr(
                "count_if(user_id IS NOT NULL AND is_known IS NULL) AS unknown_users"
            ),
        )
    )
