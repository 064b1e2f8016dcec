"""Order-dependent operations that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import Names, as_column, as_tuple, quoted, sql_string
from tablewright.errors import ConfigError
from tablewright.session import materialize
from tablewright.skew import (
    HOT_KEY_ROWS,
    find_hot_key_hashes,
    get_shuffle_partitions,
    sort_with_salt,
)

# monotonically_increasing_id() stores the row offset in this many low bits, below the partition ID.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """A SQL expression to sort by. If ``nulls_last`` is unset, nulls sort as the smallest value."""

    expression: str
    descending: bool = False
    nulls_last: bool | None = None

    def __str__(self) -> str:
        direction = "DESC" if self.descending else "ASC"
        return f"{self.expression} {direction} NULLS {'LAST' if self._nulls_last else 'FIRST'}"

    def column(self) -> Column:
        value = F.expr(self.expression)
        if self.descending:
            return (
                value.desc_nulls_last()
                if self._nulls_last
                else value.desc_nulls_first()
            )
        return value.asc_nulls_last() if self._nulls_last else value.asc_nulls_first()

    @property
    def _nulls_last(self) -> bool:
        return self.descending if self.nulls_last is None else self.nulls_last


# A plain column name sorts in ascending order.
SortOrder = str | SortKey | Sequence[str | SortKey]


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], name: str = "row_no"
) -> DataFrame:
    """Prepend a column of global, 1-based row numbers in the given ``order``.

    Each task numbers its own range partition, and only the partition sizes are collected. The
    sorted data is materialized because sorting again would change the partition boundaries.
    """
    sorted_df = materialize(
        sort_with_salt(df, order).withColumn("_place", F.monotonically_increasing_id()),
        "ordered",
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_number = partition_offset + F.col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.select(row_number.alias(name), *map(quoted, df.columns))


def concat_values(
    df: DataFrame,
    group: Names,
    value: str,
    order: SortOrder,
    delimiter: str = ",",
    name: str = "listed",
    totals: Mapping[str, Column] | None = None,
    hot_group_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return one row per group, with its non-null values concatenated in the given ``order``.

    Regular groups use a single aggregation. A hot group, with more rows than both
    ``hot_group_rows`` and the average shuffle partition, is range-partitioned and aggregated in
    two stages, so that only partial results are merged in one task. ``totals`` are additional
    counts or sums to compute per group.
    """
    keys, order, totals = (
        list(map(quoted, as_tuple(group))),
        _to_sort_keys(order),
        totals or {},
    )
    aggregates = [_listagg(value, order, delimiter).alias(name)]
    aggregates += [total.alias(alias) for alias, total in totals.items()]
    hot_hashes = keys and find_hot_key_hashes(
        df, group, 1 / get_shuffle_partitions(df), hot_group_rows
    )
    if keys and not hot_hashes:
        return df.groupBy(keys).agg(*aggregates)

    is_hot = F.xxhash64(*keys).isin(hot_hashes) if keys else F.lit(True)
    sort_columns = [*map(F.col, keys), *(sort_key.column() for sort_key in order)]
    sorted_df = sort_with_salt(df.filter(is_hot), sort_columns)
    partial_groups = sorted_df.withColumn("_range", F.spark_partition_id()).groupBy(
        *keys, "_range"
    )
    hot_groups_df = (
        partial_groups.agg(*aggregates)
        .groupBy(keys)
        .agg(
            _listagg(name, [SortKey("_range")], delimiter).alias(name),
            *(F.sum(quoted(alias)).alias(alias) for alias in totals),
        )
    )
    return (
        df.filter(~is_hot).groupBy(keys).agg(*aggregates).union(hot_groups_df)
        if keys
        else hot_groups_df
    )


def concat_first_values(
    df: DataFrame,
    group: Names,
    value: str,
    order: SortOrder,
    limit: int,
    delimiter: str = ",",
    name: str = "listed",
) -> DataFrame:
    """Like ``concat_values``, but truncate before the ``limit``-th delimiter; 0 means no limit.

    Delimiters inside values also count. Since each additional value adds at least one, only a
    group's first values can appear in the result, and each task drops the rest before the shuffle.
    """
    if limit == 0:
        return concat_values(df, group, value, order, delimiter, name)
    if limit < 0 or not delimiter:
        raise ConfigError("cutting a list needs a limit of 0 or more, and a delimiter")
    group, order = list(map(quoted, as_tuple(group))), _to_sort_keys(order)
    non_nulls_first = [
        as_column(value).isNull(),
        *(sort_key.column() for sort_key in order),
    ]
    rank = F.row_number().over(Window.partitionBy(group).orderBy(non_nulls_first))
    return (
        df.withColumn("_rank", rank)
        .filter(F.col("_rank") <= limit + 1)
        .groupBy(group)
        .agg(
            F.substring_index(
                _listagg(value, order, delimiter), delimiter, limit
            ).alias(name)
        )
    )


def _to_sort_keys(order: SortOrder) -> list[SortKey]:
    keys = [order] if isinstance(order, (str, SortKey)) else order
    return [SortKey(quoted(key)) if isinstance(key, str) else key for key in keys]


def _listagg(value: str, order: Sequence[SortKey], delimiter: str) -> Column:
    value_sql = f"CAST({quoted(value)} AS STRING)"
    order_by = ", ".join(map(str, order))
    return F.expr(
        f"listagg({value_sql}, {sql_string(delimiter)}) WITHIN GROUP (ORDER BY {order_by})"
    )
