"""Skew-aware reads of sharded tables, so a shard with a hot key is split across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.skew import mask_key_partitioning
from tablewright.warehouse.files import FileSystemClient
from tablewright.warehouse.layout import PARTITION_COLUMN
from tablewright.warehouse.relation import RelationMetadata, Relation

# A shard is skewed if it exceeds both this size and twice the mean shard size.
MIN_CROWDED_BYTES = 128 * 1024 * 1024


def read_shards(
    table: Relation,
    metadata: RelationMetadata,
    partitions: Sequence[int] | None = None,
    numbered: bool = False,
) -> list[DataFrame]:
    """Read the table as one or two DataFrames for a join on the shard key.

    The first can be joined without a shuffle. The second holds the skewed shards, if any, with
    their bucketing masked so that Spark reads them in multiple tasks and splits their hot keys.
    """
    df = table.read_numbered(partitions)
    splits = [df]
    if metadata.layout.shard_key and (
        skewed_shards := _find_skewed_shards(table, metadata)
    ):
        is_skewed = _parse_shard_id(F.col("_metadata.file_name")).isin(skewed_shards)
        masked_keys = {
            name: mask_key_partitioning(name) for name in metadata.layout.shard_key
        }
        splits = [df.filter(~is_skewed), df.filter(is_skewed).withColumns(masked_keys)]
    return splits if numbered else [split.drop(PARTITION_COLUMN) for split in splits]


def _find_skewed_shards(table: Relation, metadata: RelationMetadata) -> list[int]:
    """Return the IDs of skewed shards based on file sizes, without opening any files."""
    total_bytes = FileSystemClient(table.spark, metadata.location).size(
        metadata.location
    )
    threshold = max(MIN_CROWDED_BYTES, 2 * total_bytes / metadata.layout.shards)
    if total_bytes <= threshold:
        return []
    files_df = table.spark.read.format("binaryFile").load(metadata.location)
    sizes_df = files_df.groupBy(_parse_shard_id(F.col("path"))).agg(
        F.sum("length").alias("size")
    )
    return [
        shard_id for shard_id, _ in sizes_df.filter(F.col("size") > threshold).collect()
    ]


def _parse_shard_id(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"_([0-9]+)\.[^/]*$", 1).cast("int")
