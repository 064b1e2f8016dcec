"""Microbatch models, which are loaded one event-time slice at a time.

Loading a slice overwrites its existing rows, so slices can be reloaded in any order. The table is
partitioned by the slice's period, and other periods are never rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Condition, as_column
from tablewright.functions import period_start
from tablewright.operators.deletions import DeleteBySlice
from tablewright.operators.incremental import APPEND, LoadConfig, load_batch, load_with
from tablewright.periods import (
    TimeLike,
    PeriodSet,
    TimeRange,
    TimeSelection,
    as_utc,
    floor_to_period,
)
from tablewright.plans import Inputs, Model
from tablewright.session import materialize
from tablewright.warehouse import Layout, Partitioning, Relation, Writer

# Table note keys: the latest backfill, its checkpoint, and the high-water mark of all backfills.
_BACKFILL = "backfill"
_BACKFILL_REACHED = "backfill_reached"
_LOADED_UNTIL = "loaded_until"


def make_slice_load_config(
    event_time: str,
    times: TimeSelection,
    predicates: Condition | Sequence[Condition] = (),
    period: str = "day",
    options: LoadConfig = APPEND,
) -> LoadConfig:
    """Build a load config that overwrites ``times`` in a table partitioned by ``period``.

    All incoming rows are inserted, even those outside the slice. An empty batch clears the slice.
    The schema change policy, contract and remaining layout settings come from ``options``.
    """
    partitioning = Partitioning.by_time(event_time, period)
    layout = replace(options.layout or Layout(), partitioning=partitioning)
    return replace(
        options, replacing=DeleteBySlice(event_time, times, predicates), layout=layout
    )


@dataclass(frozen=True)
class MicrobatchModel:
    """A model whose output for each period is computed from the same period of its inputs.

    Attributes:
        build: The model function. Its inputs are filtered to the slice being loaded.
        event_time: The output column that assigns each row to a slice.
        period: hour, day, month or year.
        slices_per_job: The number of slices to process at once; ``None`` for all. Batching slices
            is much cheaper and gives the same result unless the model combines rows across periods.
        options: The schema change policy, contract and layout to use for loads.
    """

    build: Model
    event_time: str
    period: str = "day"
    slices_per_job: int | None = 1
    options: LoadConfig = APPEND

    def load(self, times: TimeSelection) -> LoadConfig:
        """Return the load config that overwrites ``times`` in the model's table."""
        return make_slice_load_config(
            self.event_time, times, period=self.period, options=self.options
        )


def backfill(
    table: Relation,
    model: MicrobatchModel,
    inputs: Inputs,
    begin: TimeLike,
    end: TimeLike,
    max_jobs: int | None = None,
) -> bool:
    """Load every slice overlapping ``[begin, end)`` in full, and return whether all were loaded.

    A checkpoint is committed with each job's rows. Calling this again for the same range, after a
    failure or after ``max_jobs`` jobs, resumes from that checkpoint. Once the range is complete,
    another call reloads it from the start.
    """
    full_range = TimeRange(begin, end).in_whole(model.period)
    backfill_id = f"{full_range.start} to {full_range.end}"
    writer = Writer(table)
    start = full_range.start
    if (
        writer.note(_BACKFILL) == backfill_id
        and as_utc(writer.note(_BACKFILL_REACHED)) < full_range.end
    ):
        start = writer.note(_BACKFILL_REACHED)
    jobs = TimeRange(start, full_range.end).split(model.period, model.slices_per_job)
    for times in jobs[:max_jobs]:
        high_water_mark = max(str(times.end), writer.note(_LOADED_UNTIL) or "")
        checkpoint = {
            _BACKFILL: backfill_id,
            _BACKFILL_REACHED: str(times.end),
            _LOADED_UNTIL: high_water_mark,
        }
        load_with(
            Writer(table),
            model.build(inputs.within(times)),
            model.load(times),
            checkpoint,
        )
    return max_jobs is None or len(jobs) <= max_jobs


def load_recent(
    table: Relation,
    model: MicrobatchModel,
    inputs: Inputs,
    begin: TimeLike,
    now: TimeLike,
    lookback: int = 1,
) -> Relation:
    """Reload the period containing ``now``, plus ``lookback`` earlier ones for late-arriving data.

    Intended for scheduled runs. A new table is backfilled from ``begin``. If earlier runs were
    missed or interrupted, this also catches up from the last loaded slice.
    """
    begin = as_utc(begin)
    now = as_utc(now)
    writer = Writer(table)
    start = floor_to_period(now, model.period, -lookback) if writer.stored else begin
    if loaded_until := writer.note(_LOADED_UNTIL):
        start = min(
            start, floor_to_period(as_utc(loaded_until), model.period, -lookback)
        )
    backfill(
        table, model, inputs, max(start, begin), floor_to_period(now, model.period, 1)
    )
    return table


def reload_periods(
    table: Relation,
    model: MicrobatchModel,
    inputs: Inputs,
    timestamps: Iterable[TimeLike],
) -> Relation:
    """Reload the periods containing ``timestamps``. The periods need not be contiguous.

    If ``timestamps`` is empty, this only ensures that the table exists.
    """
    starts = PeriodSet(model.period, timestamps).starts
    if not starts and table.exists():
        return table
    jobs = batched(starts, model.slices_per_job or len(starts)) if starts else [[]]
    for job in jobs:
        times = PeriodSet(model.period, job)
        load_batch(table, model.build(inputs.within(times)), model.load(times))
    return table


def reconcile(
    table: Relation,
    source_df: DataFrame,
    event_time: str,
    period: str = "day",
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compare a table with its source and rebuild the periods that differ.

    Periods are compared by row count and a checksum of all values, so only one small row per
    period is shuffled. Rows with a null event time belong to no period and are left unchanged.

    Returns one row per period found on either side: ``period_start``, ``rebuilt``, and the structs
    ``stored`` and ``source``, computed before the rebuild. Each struct has ``row_count``,
    ``checksum`` and the aggregates in ``totals``, or is null if that side had no rows.
    """
    Writer(table).require_table()
    existing_df = table.read()
    columns = [as_column(name) for name in existing_df.columns]
    row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
    # Duplicate rows cancel out under XOR, so also sum the high bits of each hash.
    checksum = F.array(F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 40)))
    metrics = F.struct(
        F.count("*").alias("row_count"),
        checksum.alias("checksum"),
        *(total.alias(name) for name, total in (totals or {}).items()),
    )

    def aggregate_by_period(df: DataFrame, side: str) -> DataFrame:
        timestamped_df = df.filter(as_column(event_time).isNotNull())
        start = period_start(period, event_time).alias("period_start")
        return timestamped_df.groupBy(start).agg(metrics.alias(side))

    match_condition = (
        "stored.row_count <=> source.row_count AND stored.checksum <=> source.checksum"
    )
    comparison_df = materialize(
        aggregate_by_period(existing_df, "stored")
        .join(
            aggregate_by_period(source_df.to(existing_df.schema), "source"),
            "period_start",
            "full",
        )
        .withColumn("rebuilt", ~F.expr(match_condition)),
        "reconcile",
    )
    mismatches = comparison_df.filter("rebuilt").select("period_start").collect()
    if stale_periods := PeriodSet(period, (row.period_start for row in mismatches)):
        config = make_slice_load_config(event_time, stale_periods, period=period)
        load_batch(table, source_df.filter(stale_periods.contains(event_time)), config)
    return comparison_df
