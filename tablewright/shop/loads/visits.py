"""Incremental loads of the weekly batches that record each location's last van visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_pending_batches
from tablewright.shop.sources import read_source, build_sharded_layout
from tablewright.warehouse import Database, Relation

LOCATION_COLUMNS = ("state", "county", "city")


def latest_visits(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load each visit batch with a delete+insert keyed on location."""
    database = database or Database.scratch(spark, "loads")
    return _load_visits(
        database["latest_visits"], data_dir, DeleteByKey(LOCATION_COLUMNS)
    )


def visits_not_superseded(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Like ``latest_visits``, but a stale batch never deletes a more recent visit."""
    conditional_delete = DeleteByKey(
        LOCATION_COLUMNS,
        predicates="incoming.newest_visit >= last_visit_date",
        incoming_summary={"newest_visit": "max(last_visit_date)"},
    )
    database = database or Database.scratch(spark, "loads")
    return _load_visits(database["visits"], data_dir, conditional_delete)


def _load_visits(table: Relation, data_dir: str, strategy: DeleteByKey) -> DataFrame:
    visits = read_source(table.spark, data_dir, "visit_batches").drop("loaded_at")
    layout = build_sharded_layout(
        table.spark, data_dir, "visit_batches", LOCATION_COLUMNS
    )
    return load_pending_batches(
        table, visits, "batch_no", LoadConfig(strategy, layout=layout)
    ).read()
