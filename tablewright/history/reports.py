"""History table reports: daily key counts, value transitions and validity interval audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import Names, as_tuple, quoted
from tablewright.functions import date_diff
from tablewright.functions.dates import MICROSECONDS_PER_UNIT
from tablewright.history.changes import pair_with_successors
from tablewright.history.spec import HistoryColumns, Snapshot
from tablewright.periods import TimeLike, as_utc, time_literal
from tablewright.skew import with_range_bucket

_OPEN_END = 2**63 - 1


def count_by_day(
    history: DataFrame,
    key: Names,
    by: Names,
    first_day: TimeLike,
    last_day: TimeLike,
    columns: HistoryColumns = HistoryColumns(),
) -> DataFrame:
    """Count the distinct keys with a valid version at the start of each day, per group.

    Returns ``date_day``, the ``by`` columns and ``key_count``, omitting zero counts. To avoid
    exploding versions into one row per day, each contributes +1 at its start and -1 at its end,
    and the count is a running total. Window partitions hold at most one row per day.
    """
    key = list(map(quoted, as_tuple(key)))
    by = list(map(quoted, as_tuple(by)))
    first_day = as_utc(first_day).date()
    day_count = (as_utc(last_day).date() - first_day).days + 1

    def ceil_day_offset(timestamp: Column) -> Column:
        day = timestamp.cast("date")
        return F.datediff(day, F.lit(first_day)) + (
            timestamp > day.cast("timestamp_ntz")
        ).cast("int")

    start = F.greatest(ceil_day_offset(columns.start()), F.lit(0))
    stop = F.least(ceil_day_offset(columns.end()), F.lit(day_count))
    intervals = (
        history.filter(columns.start().isNotNull() & (start < stop))
        .groupBy(*key, *by, start.alias("_start"))
        .agg(F.max(stop).alias("_stop"))
    )
    key_window = Window.partitionBy(*key, *by).orderBy("_start")
    prev_max_stop = F.max("_stop").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = (
        intervals.withColumn("_start", F.greatest("_start", prev_max_stop))
        .filter("_start < _stop")
        .selectExpr(*by, "stack(2, _start, 1, _stop, -1) AS (_day, _step)")
        .groupBy(*by, "_day")
        .agg(F.sum("_step").alias("_step"))
    )
    group_window = Window.partitionBy(by).orderBy("_day")
    running_totals = deltas.withColumns(
        {
            "key_count": F.sum("_step").over(group_window),
            "_until": F.lead("_day").over(group_window),
        }
    )
    return (
        running_totals.filter("key_count > 0")
        .withColumn("_day", F.explode(F.expr("sequence(_day, _until - 1)")))
        .select(
            F.date_add(F.lit(first_day), "_day").alias("date_day"), *by, "key_count"
        )
    )


def count_transitions(history: DataFrame, spec: Snapshot, column: str) -> DataFrame:
    """Count transitions between values of ``column``, with the closed versions' mean duration.

    Returns ``from_COLUMN``, ``to_COLUMN``, ``deleted`` (the key was deleted from the source, so
    there is no new value), ``transition_count`` and ``mean_days``.
    """
    closed = F.col("closed")
    successor = F.col("successor")
    start = closed[spec.columns.valid_from]
    end = closed[spec.columns.valid_to]
    duration_micros = date_diff("microsecond", start, end)
    return (
        pair_with_successors(history, spec)
        .filter(closed.isNotNull())
        .groupBy(
            closed[column].alias(f"from_{column}"),
            successor[column].alias(f"to_{column}"),
            successor.isNull().alias("deleted"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.avg(duration_micros / MICROSECONDS_PER_UNIT["day"]).alias("mean_days"),
        )
    )


def audit_versions(
    history: DataFrame, key: Names, columns: HistoryColumns = HistoryColumns()
) -> DataFrame:
    """Find keys whose versions, ordered by start and end, don't form a contiguous timeline.

    Returns the key, ``version_count``, ``open_count``, ``reversed_count`` (versions that end before
    they start), ``overlap_count`` (versions that end after the next starts) and ``gap_count``
    (versions that end before the next starts).

    Adjacent versions are compared in three stages: among versions with the same start, within a
    time range bucket, and across buckets. This avoids sorting all of a hot key's versions in a
    single task.
    """
    key = list(map(quoted, as_tuple(key)))
    epoch = time_literal("1970-01-01")
    start = F.col("_start")
    end = F.col("_end")
    versions = history.select(
        *key,
        date_diff("microsecond", epoch, columns.start()).alias("_start"),
        F.coalesce(
            date_diff("microsecond", epoch, columns.end()), F.lit(_OPEN_END)
        ).alias("_end"),
    )
    last_end = F.max(end)
    counts_by_start = (
        with_range_bucket(versions, start, "_range")
        .groupBy(*key, "_range", "_start")
        .agg(
            last_end.alias("_end"),
            F.count("*").alias("version_count"),
            F.count_if(end == _OPEN_END).alias("open_count"),
            F.count_if(end < start).alias("reversed_count"),
            (F.count_if(end > start) - F.max(end > start).cast("int")).alias(
                "overlap_count"
            ),
            (F.count_if(end < start) - F.min(end < start).cast("int")).alias(
                "gap_count"
            ),
        )
    )
    counts_by_range = _merge_intervals(counts_by_start, [*key, "_range"])
    return (
        _merge_intervals(counts_by_range, key)
        .filter("open_count > 1 OR reversed_count + overlap_count + gap_count > 0")
        .drop("_start", "_end")
    )


def _merge_intervals(intervals: DataFrame, group_columns: list[str]) -> DataFrame:
    """Merge each group's consecutive intervals, counting the overlaps and gaps between them.

    An interval has the ``_start`` of its first version, the ``_end`` of its last, and its counts.
    """
    next_start = F.lead("_start").over(
        Window.partitionBy(group_columns).orderBy("_start")
    )
    return (
        intervals.withColumn("_next", next_start)
        .groupBy(group_columns)
        .agg(
            F.min("_start").alias("_start"),
            F.expr("max(_end) FILTER (WHERE _next IS NULL)").alias("_end"),
            F.sum("version_count").alias("version_count"),
            F.sum("open_count").alias("open_count"),
            F.sum("reversed_count").alias("reversed_count"),
            F.expr("sum(overlap_count) + count_if(_end > _next)").alias(
                "overlap_count"
            ),
            F.expr("sum(gap_count) + count_if(_end < _next)").alias("gap_count"),
        )
    )
