"""Joins that use the storage layout of tables to avoid shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, all_of, as_tuple, quoted
from tablewright.errors import ConfigError
from tablewright.skew import HOT_KEY_ROWS, find_hot_key_hashes, mask_key_partitioning
from tablewright.warehouse import Relation

MAX_REPLICATED_BYTES = 128 * 1024 * 1024


def join_sharded(
    left: Relation, right: Relation, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Inner join two tables on their shard keys. Columns are ``left.X`` and ``right.X``.

    Each task joins one pair of matching shards, so neither table is shuffled. A hot key, with more
    rows than both ``hot_key_rows`` and the average shard, would cause a straggler task. Its rows
    are instead read by many tasks, and the other table's matching rows are broadcast to them. Hot
    keys are shuffled only if the broadcast side exceeds ``MAX_REPLICATED_BYTES``. Null keys are
    never treated as hot.
    """
    left_side = _JoinSide(left, "left")
    right_side = _JoinSide(right, "right")
    if not left_side.shards or (left_side.shards, left_side.key_types) != (
        right_side.shards,
        right_side.key_types,
    ):
        raise ConfigError(f"{left} and {right} are not sharded alike")
    condition = all_of(
        f"`left`.{quoted(left_name)} = `right`.{quoted(right_name)}"
        for left_name, right_name in zip(left_side.key, right_side.key, strict=True)
    )
    hot_left = left_side.hot_keys(hot_key_rows)
    hot_right = right_side.hot_keys(hot_key_rows) - hot_left
    hot_hashes = hot_left | hot_right
    joined_df = (
        left_side.without(hot_hashes)
        .hint("merge")
        .join(right_side.without(hot_hashes), condition)
    )
    if hot_left:
        joined_df = joined_df.union(
            left_side.only(hot_left).join(
                _broadcast_if_small(right_side.only(hot_left)), condition
            )
        )
    if hot_right:
        joined_df = joined_df.union(
            _broadcast_if_small(left_side.only(hot_right)).join(
                right_side.only(hot_right), condition
            )
        )
    return joined_df


def join_replicated(
    df: DataFrame, lookup: Relation, on: Names, how: str = "left"
) -> DataFrame:
    """Broadcast join a replicated lookup table to ``df`` to avoid a shuffle.

    Falls back to a regular join if the table isn't declared replicated or exceeds the size limit.
    """
    lookup_df = lookup.read()
    can_broadcast = (
        lookup.describe().layout.replicated
        and lookup.size() <= MAX_REPLICATED_BYTES
        and _estimate_uncompressed_bytes(lookup_df) <= MAX_REPLICATED_BYTES
    )
    return df.join(
        F.broadcast(lookup_df) if can_broadcast else lookup_df, list(as_tuple(on)), how
    )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return (
        F.broadcast(df)
        if _estimate_uncompressed_bytes(df) <= MAX_REPLICATED_BYTES
        else df
    )


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``, which can be a thousand times its Parquet size."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 16 * len(df.columns)
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]


class _JoinSide:
    """One side of a sharded join. Hot keys are identified by their hashes."""

    def __init__(self, table: Relation, alias: str):
        layout = table.describe().layout
        self.rows, self.alias = table.read(), alias
        self.key = layout.shard_key
        self.shards = layout.shards
        self.key_types = [
            dtype for _, dtype in self.rows.select(*map(quoted, self.key)).dtypes
        ]
        self._hash = F.xxhash64(*map(quoted, self.key))

    def hot_keys(self, min_rows: int) -> set[int]:
        return find_hot_key_hashes(
            self.rows, self.key, 1 / self.shards, min_rows, nulls=False
        )

    def without(self, hot: set[int]) -> DataFrame:
        return self.rows.filter(~self._hash.isin(hot)).alias(self.alias)

    def only(self, hot: set[int]) -> DataFrame:
        masked_keys = {name: mask_key_partitioning(name) for name in self.key}
        return (
            self.rows.filter(self._hash.isin(hot))
            .withColumns(masked_keys)
            .alias(self.alias)
        )
