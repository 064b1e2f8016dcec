"""Physical layout of a table's data files. Layout affects read cost, never the rows returned."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.columns import (
    Names,
    as_column,
    as_tuple,
    quoted,
    quoted_list,
    require_choice,
    require_columns,
    sql_string,
)
from tablewright.errors import ConfigError
from tablewright.periods import PERIODS, period_number_column
from tablewright.skew import sort_with_salt

# Internal partition number column, derived on write and hidden on read.
PARTITION_COLUMN = "tw_part"
NULL_PARTITION = 0

BYTES_PER_SHARD = 512 * 1024 * 1024

# An equality lookup reads one hash stripe; a range lookup reads part of every stripe.
HASH_STRIPES = 16


@dataclass(frozen=True)
class Partitioning:
    """Specification for numbered table partitions that loads can overwrite individually.

    Attributes:
        expression: SQL expression for a row's partition number, or its time if ``period`` is set.
        period: hour, day, month or year.
        gather: Rebalance rows by partition and shard before writing, to avoid small files. Not
            worth the shuffle if there are few partitions and rows are already grouped by shard.
    """

    expression: str
    period: str | None = None
    gather: bool = True

    def __post_init__(self) -> None:
        if self.period:
            require_choice(self.period, PERIODS, "period")

    @classmethod
    def by_time(cls, column: str, period: str = "day") -> Partitioning:
        """Partition by period of a date or timestamp column, with one partition for nulls."""
        return cls(quoted(column), period)

    def follows(self, column: str) -> bool:
        """Return whether the table is time-partitioned on ``column``."""
        return (
            bool(self.period) and self.expression.strip("`").lower() == column.lower()
        )

    def number(self) -> Column:
        """Return the expression that computes a row's partition number."""
        value = F.expr(self.expression)
        number = (
            period_number_column(value, self.period)
            if self.period
            else value.cast("bigint")
        )
        return F.coalesce(number, F.lit(NULL_PARTITION))


@dataclass
class Index:
    """Columns to optimize for lookups.

    Parquet has no index structures, so the table is clustered instead. An ``ordered`` index
    sorts it for range lookups. A ``hash`` index clusters it by the columns' hash and adds Bloom
    filters for equality lookups. Only the first index of each kind drives the clustering.
    Writes that would create duplicate keys in a ``unique`` index are rejected.
    """

    columns: Names
    kind: str = "ordered"
    unique: bool = False

    def __post_init__(self) -> None:
        self.columns = as_tuple(self.columns)
        require_choice(self.kind, ("ordered", "hash"), "index kind")
        if not self.columns:
            raise ConfigError("an index needs at least one column")


@dataclass
class Layout:
    """Physical layout options, stored with the table and applied to subsequent loads.

    Attributes:
        partitioning: Lets loads and deletes rewrite only the affected partitions.
        shard_key: Bucketing columns. Tables with the same number of shards (Spark buckets) can be
            joined and grouped on this key without a shuffle.
        shards: Shard count; defaults to the session's parallelism. See ``estimate_shard_count``.
        unique_key: A declared, unenforced key. Used as the shard key if none is set.
        sort_key: Sort order of the rows within each file, nulls first.
        indexes: See ``Index``.
        collation: A Spark collation, such as ``UTF8_LCASE``, for every string column.
        replicated: Marks a small lookup table that joins may broadcast.
        primary_key: A declared, unenforced key that should also be non-null.
    """

    partitioning: Partitioning | None = None
    shard_key: Names = ()
    shards: int | None = None
    unique_key: Names = ()
    sort_key: Names = ()
    indexes: Sequence[Index] = ()
    collation: str | None = None
    replicated: bool = False
    primary_key: Names = ()

    def __post_init__(self) -> None:
        self.primary_key = as_tuple(self.primary_key)
        self.shard_key, self.unique_key = as_tuple(self.shard_key), as_tuple(
            self.unique_key
        )
        self.sort_key, self.indexes = as_tuple(self.sort_key), tuple(self.indexes)
        if self.replicated and self.shard_key:
            raise ConfigError(
                "a replicated table is copied whole, so it can have no shard key"
            )
        if not self.replicated:
            self.shard_key = self.shard_key or self.unique_key
        if self.shards is not None and (self.shards < 1 or not self.shard_key):
            raise ConfigError(
                "the number of shards must be positive and needs a shard key"
            )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Layout:
        options = json.loads(text)
        if options.get("partitioning"):
            options["partitioning"] = Partitioning(**options["partitioning"])
        options["indexes"] = [Index(**index) for index in options.get("indexes", ())]
        return cls(**options)

    def unique_indexes(self) -> list[Names]:
        """Return the columns of each unique index."""
        return [index.columns for index in self.indexes if index.unique]

    def definition(self, df: DataFrame) -> str:
        """Build the DDL that follows ``CREATE TABLE <name>`` for the schema of ``df``."""
        if PARTITION_COLUMN in map(str.lower, df.columns):
            raise ConfigError(f"the column name {PARTITION_COLUMN} is reserved")
        require_columns(
            df.columns, self.primary_key + self.unique_key, "a declared key"
        )
        require_columns(df.columns, self.shard_key, "the shard key")
        require_columns(df.columns, self.sort_key, "the sort key")
        require_columns(
            df.columns, self._indexed("ordered") + self._indexed("hash"), "an index"
        )
        clauses = [f"({self.collated(df.schema).toNullable().toDDL()}) USING parquet"]
        if hash_columns := self._indexed("hash"):
            flags = ["adaptive.enabled", *(f"enabled#{name}" for name in hash_columns)]
            options = [
                f"{sql_string(f'parquet.bloom.filter.{flag}')} = true" for flag in flags
            ]
            clauses.append(f"OPTIONS ({', '.join(options)})")
        if self.partitioning:
            clauses.append(f"PARTITIONED BY ({PARTITION_COLUMN} BIGINT)")
        if self.shard_key:
            clauses.append(f"CLUSTERED BY ({quoted_list(self.shard_key)})")
            if sort_columns := dict.fromkeys(
                [*self.sort_key, *self._indexed("ordered")]
            ):
                clauses.append(f"SORTED BY ({quoted_list(sort_columns)})")
            clauses.append(f"INTO {self.shards} BUCKETS")
        return " ".join(clauses)

    def arrange(self, df: DataFrame, existing_df: DataFrame | None = None) -> DataFrame:
        """Union ``df`` with ``existing_df``, if given, and distribute the rows for writing.

        A skewed partition, shard or sort value is split across multiple write tasks.
        ``existing_df`` comes from files in this layout, so it needs no shuffle if they are sharded.
        """
        if existing_df is not None:
            if self.shard_key:
                return self._numbered(existing_df).union(self.arrange(df))
            df = existing_df.union(df)
        df = self._numbered(df)
        shuffle_keys = []
        rebalance = True
        if self.partitioning:
            shuffle_keys = [PARTITION_COLUMN]
            rebalance = self.partitioning.gather
        if self.shard_key:
            shard_id = F.pmod(F.hash(*map(quoted, self.shard_key)), self.shards)
            df = df.withColumn("_shard", shard_id)
            shuffle_keys = [*shuffle_keys, "_shard"]
        elif sort_columns := self._cluster_order():
            return sort_with_salt(df, [*map(as_column, shuffle_keys), *sort_columns])
        return (
            df.hint("rebalance", *shuffle_keys) if shuffle_keys and rebalance else df
        ).drop("_shard")

    def collated(self, schema: StructType) -> StructType:
        """Return ``schema`` with the table's collation applied to its string columns."""
        if not self.collation:
            return schema
        string_type = StringType(self.collation)
        return StructType(
            [
                (
                    StructField(field.name, string_type, metadata=field.metadata)
                    if isinstance(field.dataType, StringType)
                    else field
                )
                for field in schema
            ]
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        if self.collation:
            df = df.to(self.collated(df.schema))
        if self.partitioning:
            df = df.withColumn(PARTITION_COLUMN, self.partitioning.number())
        return df

    def _cluster_order(self) -> list[Column]:
        sort_columns = [as_column(name) for name in self.sort_key]
        if hash_keys := [
            index.columns for index in self.indexes if index.kind == "hash"
        ]:
            sort_columns.append(
                F.pmod(F.hash(*map(quoted, hash_keys[0])), HASH_STRIPES)
            )
        return sort_columns + [as_column(name) for name in self._indexed("ordered")]

    def _indexed(self, kind: str) -> list[str]:
        indexes = [index for index in self.indexes if index.kind == kind]
        return list(dict.fromkeys(name for index in indexes for name in index.columns))


def estimate_shard_count(spark: SparkSession, table_bytes: int = 0) -> int:
    """Estimate a shard count that uses all cores and keeps each shard small enough for one task."""
    shard_count = max(
        spark.sparkContext.defaultParallelism, math.ceil(table_bytes / BYTES_PER_SHARD)
    )
    return min(
        shard_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
