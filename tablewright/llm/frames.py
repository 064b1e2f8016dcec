"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.columns import as_column, quoted
from tablewright.session import new_scratch_path, unique_name
from tablewright.skew import skew_join_aggregate, get_shuffle_partitions
from tablewright.warehouse import Database

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes each. Small row groups and frequent size checks limit per-task buffering.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

KEY_TYPE = "STRUCT<id: BIGINT, content: BIGINT>"


def normalize_text(text_col: str) -> Column:
    """Cast the column to a string with binary collation, replacing nulls with empty strings."""
    return F.coalesce(
        F.collate(as_column(text_col).cast("string"), "UTF8_BINARY"), F.lit("")
    )


def cast_id(id_col: str) -> Column:
    return as_column(id_col).cast("long")


def row_key(id_col: str, *cols: Column) -> Column:
    """Build a non-null key from the row's ID and a hash of its content columns."""
    return F.struct(
        cast_id(id_col).alias("id"), F.xxhash64(*cols).alias("content")
    ).cast(KEY_TYPE)


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Join ``results`` onto ``rows``. ``results`` must have at most one row per ``key``."""
    key_col = unique_name("key")
    result_cols = [column for column in results.columns if column != "key"]
    df = rows.withColumn(key_col, key).drop(*result_cols)
    return skew_join_aggregate(
        df, results.withColumnRenamed("key", key_col), key_col
    ).drop(key_col)


@dataclass(frozen=True)
class BucketedDatabase:
    """A scratch database whose tables all have ``count`` buckets, so joins avoid a shuffle."""

    database: Database
    count: int

    @classmethod
    def sized_for(cls, rows: DataFrame) -> BucketedDatabase:
        """Create a database with a bucket per input file or shuffle partition, whichever is more."""
        spark = rows.sparkSession
        num_buckets = max(len(rows.inputFiles()), get_shuffle_partitions(rows))
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(Database.scratch(spark, "buckets"), min(num_buckets, max_buckets))

    def add(self, rows: DataFrame, name: str, key: str) -> DataFrame:
        """Append ``rows`` to a table bucketed by ``key`` and return the full table.

        No shuffle is needed: each task sorts its own rows and writes one file per bucket.
        """
        spark = rows.sparkSession
        table = str(self.database[name])
        options = ", ".join(
            f"'{option}' = '{value}'" for option, value in _PARQUET_OPTIONS.items()
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({rows.schema.toNullable().toDDL()}) USING parquet"
            f" OPTIONS ({options}) CLUSTERED BY ({quoted(key)}) INTO {self.count} BUCKETS"
        )
        with _shuffle_cleanup_enabled(spark):
            rows.write.insertInto(table)
        return spark.table(table)


def materialize(
    rows: DataFrame,
    label: str,
    buckets: BucketedDatabase | None = None,
    key: str = "row",
) -> DataFrame:
    """Write ``rows`` to shared scratch storage, clean up their shuffle files and read them back.

    If ``buckets`` is given, append to its table ``label`` instead, bucketed by ``key``.
    """
    if buckets:
        return buckets.add(rows, label, key)
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_numbered(
    rows: DataFrame, label: str, buckets: BucketedDatabase | None = None
) -> DataFrame:
    """Add a unique ID column ``row``, then ``materialize`` the result so the IDs are stable."""
    return materialize(
        rows.withColumn("row", F.monotonically_increasing_id()), label, buckets
    )


def partition_and_sort(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys`` so each group is contiguous within one partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Does nothing if cleanup is already enabled, so concurrent threads cannot leave it on.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")
