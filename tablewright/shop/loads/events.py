"""Incremental loads of the site's event log, where events arrive up to eleven days late.

Historical runs are reproduced by filtering the source to events that had arrived by the run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_batch, run_incremental
from tablewright.operators.microbatch import (
    MicrobatchModel,
    backfill,
    load_recent,
    reconcile,
    make_slice_load_config,
)
from tablewright.periods import TimeLike, TimeRange, time_literal
from tablewright.plans import Inputs
from tablewright.shop.sources import (
    EVENT_TIME_COLUMNS,
    read_source,
    build_sharded_layout,
    source_inputs,
)
from tablewright.warehouse import Database

FIRST_DAY = "2020-01-01"
WEEKLY_RUNS = ("2020-01-08", "2020-01-15", "2020-01-22", None)
MORNING_RUNS = tuple(f"2020-01-{day} 06:00:00" for day in range(25, 30))

DAILY_SLICE_LOAD = make_slice_load_config("event_time", TimeRange())


def newer_events(events: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Return events above the high-water mark of ``stored``, using a pushdown-friendly filter."""
    high_water_mark = (
        None if stored is None else stored.agg(F.max("event_time")).first()[0]
    )
    event_time = F.col("event_time")
    return events.filter(
        event_time.isNotNull()
        if high_water_mark is None
        else event_time > time_literal(high_water_mark)
    )


def events_above_high_water(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[TimeLike | None] = WEEKLY_RUNS,
    database: Database | None = None,
) -> DataFrame:
    """Append ``newer_events`` on each run. This is the cheapest load, but misses late events."""
    database = database or Database.scratch(spark, "loads")
    events = read_source(spark, data_dir, "shop_events").select(
        "id", "event_time", "loaded_at"
    )
    table = database["timely_events"]
    for run_no, run_at in enumerate(run_times, start=1):
        available_events = events.filter(TimeRange(end=run_at).contains("loaded_at"))
        run_incremental(
            table,
            partial(newer_events, available_events.withColumn("run_no", F.lit(run_no))),
        )
    return table.read()


def events_as_last_delivered(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[TimeLike | None] = WEEKLY_RUNS,
) -> DataFrame:
    """Upsert events that arrived since the previous run, so redelivered events replace old rows.

    Unlike an event-time high-water mark, this captures all late-arriving events. Only daily
    partitions with replaced rows are rewritten.
    """
    events = read_source(spark, data_dir, "shop_events")
    events = events.select("id", "user_id", "kind", "event_time", "loaded_at")
    table = Database.scratch(spark, "loads")["events"]
    layout = build_sharded_layout(
        spark, data_dir, "shop_events", "id", DAILY_SLICE_LOAD.layout.partitioning
    )
    for previous_run_at, run_at in pairwise([None, *run_times]):
        batch = events.filter(TimeRange(previous_run_at, run_at).contains("loaded_at"))
        load_batch(table, batch, LoadConfig(DeleteByKey("id"), layout=layout))
    return table.read()


def dated_events(inputs: Inputs) -> DataFrame:
    """Return events with an ``event_day`` column derived from ``event_time``."""
    return inputs["shop_events"].selectExpr(
        "id",
        "user_id",
        "kind",
        "amount",
        "event_time",
        "CAST(event_time AS DATE) AS event_day",
    )


def backfilled_events(
    spark: SparkSession,
    data_dir: str,
    end: TimeLike = "2020-01-30",
    database: Database | None = None,
) -> DataFrame:
    """Backfill ``dated_events`` by day, stopping after one job and resuming if incomplete."""
    database = database or Database.scratch(spark, "loads")
    model = MicrobatchModel(dated_events, "event_time", period="day", slices_per_job=15)
    table = database["dated_events"]
    inputs = source_inputs(spark, data_dir)
    if not backfill(table, model, inputs, FIRST_DAY, end, max_jobs=1):
        backfill(table, model, inputs, FIRST_DAY, end)
    return table.read()


def totals_by_day_and_kind(run_at: TimeLike, inputs: Inputs) -> DataFrame:
    """Aggregate event count and total amount by day and kind, and add the run timestamp."""
    return (
        dated_events(inputs)
        .groupBy("event_day", "kind")
        .agg(F.count("*").alias("event_count"), F.sum("amount").alias("amount_cents"))
        .withColumn("run_at", time_literal(run_at))
    )


def daily_event_totals(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[TimeLike] = MORNING_RUNS,
    lookback: int = 1,
    database: Database | None = None,
) -> DataFrame:
    """Update daily totals each morning, reprocessing ``lookback`` earlier days for late events."""
    database = database or Database.scratch(spark, "loads")
    events = read_source(spark, data_dir, "shop_events")
    table = database["daily_totals"]
    for run_at in run_times:
        sources = {
            "shop_events": events.filter(F.col("loaded_at") <= time_literal(run_at))
        }
        model = MicrobatchModel(
            partial(totals_by_day_and_kind, run_at), "event_day", "day", None
        )
        load_recent(
            table,
            model,
            Inputs.of(sources, EVENT_TIME_COLUMNS),
            FIRST_DAY,
            run_at,
            lookback,
        )
    return table.read()


def events_with_probes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, then overwrite a time range to remove its monitoring probes."""
    events = read_source(spark, data_dir, "shop_events").select(
        "id", "kind", "event_time"
    )
    table = Database.scratch(spark, "loads")["events"]
    load_batch(table, events.withColumn("load_no", F.lit(1)), DAILY_SLICE_LOAD)

    reload_range = TimeRange("2020-01-10 06:00:00", "2020-01-14")
    non_probe_events = events.filter(reload_range.contains("event_time")).filter(
        "kind IS DISTINCT FROM 'probe'"
    )
    load_batch(
        table,
        non_probe_events.withColumn("load_no", F.lit(2)),
        make_slice_load_config("event_time", reload_range),
    )
    return table.read()


def events_with_purchases_reloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events up to a cutoff, then reload recent purchases selected by arrival time.

    The reload overwrites by event time, so an older, late-arriving purchase can be duplicated.
    """
    events = read_source(spark, data_dir, "shop_events")
    events = events.select("id", "kind", "event_time", "loaded_at")
    table = Database.scratch(spark, "loads")["events"]
    initial_events = events.filter(TimeRange(end="2020-01-25").contains("loaded_at"))
    load_batch(table, initial_events.withColumn("load_no", F.lit(1)), DAILY_SLICE_LOAD)

    reload_range = TimeRange(start="2020-01-22")
    is_purchase = "kind = 'purchase'"
    purchases = events.filter(reload_range.contains("loaded_at")).filter(is_purchase)
    reload_config = make_slice_load_config(
        "event_time", reload_range, predicates=is_purchase
    )
    return load_batch(
        table, purchases.withColumn("load_no", F.lit(2)), reload_config
    ).read()


def late_event_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a table that missed late-arriving events, and report the results by day.

    Each daily partition initially holds only the events that arrived by 06:00 the next morning.
    """
    events = read_source(spark, data_dir, "shop_events")
    events = events.filter(TimeRange(start=FIRST_DAY).contains("event_time"))
    on_time_events = events.filter(
        "loaded_at <= event_time::DATE::TIMESTAMP_NTZ + INTERVAL 30 HOURS"
    )
    table = Database.scratch(spark, "loads")["events"]
    load_batch(table, on_time_events, DAILY_SLICE_LOAD)

    total_cents = F.zeroifnull(F.sum(F.col("amount").cast("decimal(20,0)")))
    comparison = reconcile(table, events, "event_time", totals={"cents": total_cents})
    counts_after = (
        table.read()
        .groupBy(F.col("event_time").cast("date").alias("event_day"))
        .count()
    )
    return counts_after.join(
        comparison, F.expr("event_day = CAST(period_start AS DATE)")
    ).selectExpr(
        "event_day",
        "zeroifnull(stored.row_count) AS rows_before",
        "count AS rows_after",
        "CAST(source.cents - zeroifnull(stored.cents) AS BIGINT) AS late_cents",
        "rebuilt",
    )
