"""The shop's source tables, stored as ``{name}.parquet`` in one directory.

Amounts are in cents and timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tablewright.columns import Names
from tablewright.plans import Inputs
from tablewright.sources.external import register_source
from tablewright.warehouse import Database, Layout, Partitioning, Relation
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.layout import estimate_shard_count

_ORDER_SCHEMA = "id BIGINT, user_id BIGINT, order_date DATE, status STRING"
_BATCH_METADATA_SCHEMA = "batch_no INT, loaded_at TIMESTAMP_NTZ"

SCHEMAS = {
    "raw_customers": "id BIGINT, first_name STRING, last_name STRING",
    "raw_orders": _ORDER_SCHEMA,
    "raw_payments": "id BIGINT, order_id BIGINT, payment_method STRING, amount BIGINT",
    "payment_methods": "payment_method STRING, method_group STRING, fee_bps INT",
    "order_batches": f"{_ORDER_SCHEMA}, channel STRING, item_count INT, {_BATCH_METADATA_SCHEMA}",
    "visit_batches": f"state STRING, county STRING, city STRING, last_visit_date DATE, {_BATCH_METADATA_SCHEMA}",
    "order_extracts": f"{_ORDER_SCHEMA}, extracted_at TIMESTAMP_NTZ",
    "profile_extracts": (
        "id BIGINT, first_name STRING, last_name STRING, email STRING, gender STRING, "
        "ip_address STRING, tier STRING, points INT, updated_at TIMESTAMP_NTZ, "
        "extracted_at TIMESTAMP_NTZ"
    ),
    "profile_history": (
        "id BIGINT, email STRING, tier STRING, hist_id STRING, hist_updated_at TIMESTAMP_NTZ, "
        "hist_from TIMESTAMP_NTZ, hist_to TIMESTAMP_NTZ"
    ),
    "shop_events": (
        "id BIGINT, user_id BIGINT, event_time TIMESTAMP_NTZ, kind STRING, url_path STRING, "
        "is_mobile BOOLEAN, amount BIGINT, payload STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "csv_lines": "file_name STRING, line_no BIGINT, dataset STRING, line_text STRING",
    "subscriptions": (
        "id BIGINT, user_id BIGINT, from_time TIMESTAMP_NTZ, to_time TIMESTAMP_NTZ, "
        "interval_length INT, interval_unit STRING, cycles INT, auto_renew BOOLEAN, "
        "tag_list STRING, split_on STRING, seats_text STRING, price_text STRING, "
        "trial_text STRING, signup_text STRING"
    ),
}

EVENT_TIME_COLUMNS = {"shop_events": "event_time", "raw_orders": "order_date"}


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def source_types(name: str) -> dict[str, DataType]:
    """Map each column of a source table to its declared data type."""
    return {field.name: field.dataType for field in StructType.fromDDL(SCHEMAS[name])}


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def source_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Expose all source tables as model inputs."""
    return Inputs(lambda name: read_source(spark, data_dir, name), EVENT_TIME_COLUMNS)


def estimate_source_shards(spark: SparkSession, data_dir: str, name: str) -> int:
    """Estimate a shard count from the size of a source table."""
    return estimate_folder_shards(spark, source_path(data_dir, name))


def estimate_folder_shards(spark: SparkSession, path: str) -> int:
    """Estimate a shard count from the current size of ``path``, treating it as empty if missing."""
    fs = FileSystemClient(spark, path)
    return estimate_shard_count(spark, fs.size(path) if fs.exists(path) else 0)


def build_sharded_layout(
    spark: SparkSession,
    data_dir: str,
    name: str,
    key: Names,
    partitioning: Partitioning | None = None,
) -> Layout:
    """Build a layout sized for this source and sharded on ``key``.

    Sharding lets keyed loads avoid shuffling the target table.
    """
    return Layout(partitioning, key, estimate_source_shards(spark, data_dir, name))


def attach_source(database: Database, data_dir: str, name: str) -> Relation:
    """Register a source table as ``name`` in ``database`` so views and tests can reference it."""
    return register_source(database[name], source_path(data_dir, name), SCHEMAS[name])
