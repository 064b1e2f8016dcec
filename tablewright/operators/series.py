"""Row generators: integer series and date spines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, as_column
from tablewright.functions import date_add, date_diff
from tablewright.periods import TimeLike, time_literal
from tablewright.skew import get_shuffle_partitions

NUMBERS_PER_PIECE = 10_000


def expand_series(df: DataFrame, count: ColumnOrName, name: str) -> DataFrame:
    """Explode each row into rows numbered 1 to ``count``; drop it if ``count`` is null or below 1.

    The first chunk of each series is generated without a shuffle. The remaining chunks of a long
    series are repartitioned across all tasks, so that no single row causes a straggler.
    """
    count = as_column(count).cast("bigint")
    first_chunks_df = df.filter(count >= 1).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    chunk_size = F.lit(NUMBERS_PER_PIECE)
    second_chunk_start = F.lit(NUMBERS_PER_PIECE + 1)
    chunk_starts = F.sequence(
        second_chunk_start, F.greatest(count, second_chunk_start), chunk_size
    )
    remaining_chunks_df = (
        df.filter(count > NUMBERS_PER_PIECE)
        .withColumn("_first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(df))
    )
    chunk_end = F.least(F.col("_first") + (NUMBERS_PER_PIECE - 1), count)
    return (
        first_chunks_df.union(remaining_chunks_df)
        .withColumn(name, F.explode(F.sequence("_first", chunk_end)))
        .drop("_first")
    )


def date_spine(
    spark: SparkSession, unit: str, start: TimeLike | None, end: TimeLike | None
) -> DataFrame:
    """Generate one row per ``unit`` from ``start`` (inclusive) to ``end`` (exclusive).

    The columns are ``period_no`` (1-based) and ``period_start``. The result is empty if a bound is
    missing or the bounds are reversed.
    """
    start = time_literal(start)
    end = time_literal(end)
    # Add one row for the start, and another for a step clamped to the end of a shorter month.
    series_df = expand_series(
        spark.range(1), date_diff(unit, start, end) + 2, "period_no"
    )
    period_start = date_add(unit, F.col("period_no") - 1, start).alias("period_start")
    return series_df.select("period_no", period_start).filter(
        F.col("period_start") < end
    )
