"""As-of (point-in-time) joins against SCD Type 2 history tables.

A range join would pair every row of a key with every version of that key. This implementation
scales linearly, even when both tables are skewed toward one key and its versions overlap:

* Most keys have few versions, which are collected into a small array. Rows are equi-joined on the
  key and select the valid version from that array.
* For a hot key, the timeline is split into segments at several levels, as in a segment tree. Each
  version is assigned to the segments that make up its validity interval, and each segment keeps
  only its highest-ranked version. A lookup then reads one segment per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, as_column, as_tuple, is_false_or_null, quoted
from tablewright.functions import date_diff
from tablewright.functions.dates import MICROSECONDS_PER_UNIT
from tablewright.history.spec import HistoryColumns
from tablewright.operators.ordered import add_row_numbers
from tablewright.periods import time_literal
from tablewright.session import materialize
from tablewright.skew import skew_join_aggregate, skew_anti_join

MAX_LISTED_VERSIONS = 64

_LATEST_VALID_VERSION_SQL = """
    array_max(filter(_listed, each -> each._start <= _at AND (_at >= each._end) IS NOT TRUE))
"""


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    *,
    on: Names,
    at: str,
    key: Names,
    take: Names,
    columns: HistoryColumns = HistoryColumns(),
) -> DataFrame:
    """Left-join the ``take`` columns of ``history_df`` onto ``df`` as of each row's timestamp.

    A version matches if its ``key`` equals the row's ``on`` and it was valid at the row's ``at``
    timestamp. If several match, the latest start is used, with ties broken by the greatest ``take``
    values. Each input row is returned exactly once, with nulls if no version matches.
    """
    on, take = list(as_tuple(on)), as_tuple(take)
    start = _to_epoch_microseconds(columns.start())
    end = _to_epoch_microseconds(columns.end())
    version = F.struct(start.alias("_start"), *map(quoted, take), end.alias("_end"))
    valid_history_df = history_df.filter(
        start.isNotNull() & is_false_or_null(end <= start)
    )
    versions_df = valid_history_df.select(*map(quoted, as_tuple(key)), version).toDF(
        *on, "_version"
    )
    timestamped_df = df.withColumn("_at", _to_epoch_microseconds(as_column(at)))
    timelines_df = _build_hot_key_timelines(versions_df, on)
    if timelines_df.isEmpty():
        joined_df = skew_join_aggregate(timestamped_df, _listed(versions_df, on), on)
        joined_df = joined_df.withColumn("_valid", F.expr(_LATEST_VALID_VERSION_SQL))
    else:
        joined_df = _join_with_hot_keys(
            timestamped_df, versions_df, materialize(timelines_df, "timelines"), on
        )
    return joined_df.select(
        *map(quoted, df.columns), *(f"_valid.{quoted(name)}" for name in take)
    )


def _listed(versions_df: DataFrame, on: list[str]) -> DataFrame:
    return versions_df.groupBy(*map(quoted, on)).agg(
        F.collect_list("_version").alias("_listed")
    )


def _build_hot_key_timelines(versions_df: DataFrame, on: list[str]) -> DataFrame:
    """Build a timeline for each key with more than ``MAX_LISTED_VERSIONS`` versions.

    A timeline spans the ``_first`` to the ``_last`` change, bucketed by the coarsest ``_unit`` that
    all changes align to. The valid version is constant within a bucket, so its rows share a lookup.
    """
    unit_cases = " ".join(
        f"WHEN _version._start % {size} = 0 AND zeroifnull(_version._end) % {size} = 0 THEN {size}"
        for size in sorted(MICROSECONDS_PER_UNIT.values(), reverse=True)
    )
    return (
        versions_df.groupBy(*map(quoted, on))
        .agg(
            F.count("*").alias("_size"),
            F.min("_version._start").alias("_first"),
            F.max(F.greatest("_version._start", "_version._end")).alias("_last"),
            F.min(F.expr(f"CASE {unit_cases} END")).alias("_unit"),
        )
        .filter(F.col("_size") > MAX_LISTED_VERSIONS)
        .drop("_size")
    )


def _position(time_col: str) -> Column:
    """Return the 0-based timeline bucket for ``time_col``, or null before the first change."""
    return F.expr(
        f"IF({time_col} >= _first, (least({time_col}, _last) - _first) DIV _unit, NULL)"
    )


def _join_with_hot_keys(
    df: DataFrame, versions_df: DataFrame, timelines_df: DataFrame, on: list[str]
) -> DataFrame:
    lookups_df = skew_join_aggregate(df, timelines_df, on, "inner").withColumn(
        "_position", _position("_at")
    )
    lookups_df = lookups_df.select(
        *map(quoted, timelines_df.columns), "_position"
    ).distinct()
    matches_df = _search_timelines(
        lookups_df, skew_join_aggregate(versions_df, timelines_df, on, "inner"), on
    )
    version_arrays_df = _listed(skew_anti_join(versions_df, timelines_df, on), on)
    df = skew_join_aggregate(
        df, version_arrays_df.unionByName(timelines_df, allowMissingColumns=True), on
    )
    df = skew_join_aggregate(
        df.withColumn("_position", _position("_at")), matches_df, [*on, "_position"]
    )
    return df.withColumn(
        "_valid", F.coalesce(F.expr(_LATEST_VALID_VERSION_SQL), "_version")
    )


def _search_timelines(
    lookups_df: DataFrame, versions_df: DataFrame, on: list[str]
) -> DataFrame:
    """Return the highest-ranked valid ``_version`` for each key and ``_position`` that has one.

    The segment tree has one level per hexadecimal digit of a position. A position's segment is its
    prefix up to that digit, and the 16 sibling segments share one row, the node. A version needs
    only the nodes at its two endpoints, as those in between are whole segments of the next level.
    """
    join_keys = [quoted(name) for name in on]
    timeline_length = _position("_last") + 1
    level_shifts = F.explode(
        F.sequence(F.lit(0), (F.length(F.hex(timeline_length)) - 1) * 4, F.lit(4))
    )
    ranked_df = add_row_numbers(versions_df, [F.col("_version")], "_rank")
    segment_max_ranks = [
        F.expr(f"max(_rank) FILTER (WHERE _node * 16 + {digit} BETWEEN _low AND _high)")
        for digit in range(16)
    ]
    nodes_df = (
        ranked_df.withColumn("_from", _position("_version._start"))
        .withColumn("_to", F.coalesce(_position("_version._end"), timeline_length))
        .withColumn("_scale", level_shifts)
        .withColumn("_low", F.expr("((_from - 1) >> _scale) + 1"))
        .withColumn("_high", F.expr("(_to >> _scale) - 1"))
        .filter("_low <= _high")
        .withColumn(
            "_node",
            F.explode(F.array(F.shiftright("_low", 4), F.shiftright("_high", 4))),
        )
        .groupBy(*join_keys, "_scale", "_node")
        .agg(F.array(segment_max_ranks).alias("_claims"))
    )
    probes_df = lookups_df.withColumn("_scale", level_shifts)
    probes_df = probes_df.withColumn("_node", F.expr("_position >> (_scale + 4)"))
    # Spark underestimates exploded row counts; the merge hint prevents broadcasting the nodes.
    max_ranks_df = (
        skew_join_aggregate(
            probes_df, nodes_df.hint("merge"), [*on, "_scale", "_node"], "inner"
        )
        .groupBy(*join_keys, "_position")
        .agg(F.expr("max(_claims[int((_position >> _scale) % 16)])").alias("_rank"))
    )
    return max_ranks_df.join(ranked_df.select("_rank", "_version"), "_rank")


def _to_epoch_microseconds(timestamp: Column) -> Column:
    return date_diff("microsecond", time_literal("1970-01-01"), timestamp)
