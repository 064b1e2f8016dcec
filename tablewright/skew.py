"""Utilities for skewed data, where one key or value accounts for a large share of all rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, as_column, as_tuple, quoted

# Default hot key threshold: a key with at most this many rows is processed by a single task.
HOT_KEY_ROWS = 500_000

_SAMPLED_ROWS_PER_HOT_KEY = 200


def find_hot_key_hashes(
    df: DataFrame, key: Names, min_share: float, min_rows: int, nulls: bool = True
) -> set[int]:
    """Return the ``xxhash64`` of keys exceeding both ``min_share`` of all rows and ``min_rows``.

    Key frequencies are estimated from a sample, and there are at most ``1 / min_share`` hot keys.
    If ``nulls`` is false, keys containing a null are excluded.
    """
    row_count = df.count()
    threshold = max(row_count * min_share, min_rows)
    if row_count <= threshold:
        return set()
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    sampled_keys = df.select(*map(quoted, as_tuple(key))).sample(fraction, 0)
    key_hashes = (sampled_keys if nulls else sampled_keys.dropna()).select(
        F.xxhash64("*").alias("hash")
    )
    hot_keys = (
        key_hashes.groupBy("hash").count().filter(F.col("count") > threshold * fraction)
    )
    return {row.hash for row in hot_keys.collect()}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def mask_key_partitioning(name: str) -> Column:
    """Wrap a key column in an identity expression that hides its partitioning from the planner.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle and the next operator does not rely on the join's output partitioning. An adjacent
    aggregation on the join key breaks these conditions, leaving a hot key in a single task.
    Masking the key restores both, at the cost of an extra shuffle of the aggregated result if it
    is too large to broadcast.
    """
    return F.expr(f"greatest({quoted(name)}, {quoted(name)})")


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Names, how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, letting AQE split hot keys across tasks."""
    masked_keys = {name: mask_key_partitioning(name) for name in as_tuple(on)}
    return df.join(agg_df.withColumns(masked_keys), list(masked_keys), how).withColumns(
        masked_keys
    )


def skew_semi_join(df: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return rows whose join key has a match in ``other``. Either side may be skewed."""
    return _filter_by_keys(df, other, on, "left_semi")


def skew_anti_join(df: DataFrame, other: DataFrame, on: Names) -> DataFrame:
    """Return rows whose join key has a null or no match in ``other``. Either side may be skewed."""
    return _filter_by_keys(df, other, on, "left_anti")


def sort_with_salt(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort like ``orderBy``, salting by partition ID to spread ties across adjacent partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order)
    )


def with_range_bucket(df: DataFrame, sort_value: Column, output_col: str) -> DataFrame:
    """Add ``output_col`` with the approximate quantile bucket of the numeric ``sort_value``.

    Bucket IDs increase with the value and are null for null values. This allows order-dependent
    operations on a key to run per bucket, followed by a merge of the few partial results.
    """
    num_buckets = max(get_shuffle_partitions(df), 2)
    df = df.withColumn("_position", sort_value.cast("double"))
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = set(df.approxQuantile("_position", probabilities, 0.25 / num_buckets))
    bucketizer = Bucketizer(
        splits=[
            -math.inf,
            *(sorted(filter(math.isfinite, boundaries)) or [0.0]),
            math.inf,
        ],
        inputCol="_position",
        outputCol=output_col,
        handleInvalid="keep",
    )
    return (
        bucketizer.transform(df)
        .withColumn(output_col, as_column(output_col).cast("int"))
        .drop("_position")
    )


def _filter_by_keys(df: DataFrame, other: DataFrame, on: Names, how: str) -> DataFrame:
    distinct_keys = other.select(*map(as_column, as_tuple(on))).distinct()
    return skew_join_aggregate(df, distinct_keys, on, how).select(
        *map(quoted, df.columns)
    )
