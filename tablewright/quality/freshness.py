"""Source freshness checks and arrival delay metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import as_column
from tablewright.functions import date_add, date_diff
from tablewright.periods import TimeLike, time_literal
from tablewright.plans import Inputs

DELAY_QUANTILES = {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}


@dataclass(frozen=True)
class FreshnessRule:
    """Warning and error thresholds for the age of a source's latest row.

    Without a ``loaded_at`` column, the latest file modification time is used instead.
    """

    source: str
    loaded_at: str | None
    warn_after: timedelta
    error_after: timedelta


def check_freshness(
    inputs: Inputs, rules: Sequence[FreshnessRule], now: TimeLike
) -> DataFrame:
    """Return one row per rule: ``source_name``, ``max_loaded_at``, ``age_seconds`` and ``status``.

    The status is ``pass``, ``warn`` or ``error``. A source with no timestamp gets ``error``.
    """
    now, reports = time_literal(now), []
    age = now - F.col("max_loaded_at")
    for rule in rules:
        if rule.loaded_at:
            max_loaded_at = F.max(as_column(rule.loaded_at)).cast("timestamp_ntz")
        else:
            modified_micros = F.unix_micros(F.max("_metadata.file_modification_time"))
            max_loaded_at = date_add(
                "microsecond", modified_micros, time_literal("1970-01-01")
            )
        status = (
            F.when(age.isNull() | (age > F.lit(rule.error_after)), "error")
            .when(age > F.lit(rule.warn_after), "warn")
            .otherwise("pass")
        )
        reports.append(
            inputs[rule.source]
            .agg(max_loaded_at.alias("max_loaded_at"))
            .select(
                F.lit(rule.source).alias("source_name"),
                "max_loaded_at",
                date_diff("second", "max_loaded_at", now).alias("age_seconds"),
                status.alias("status"),
            )
        )
    return reduce(DataFrame.union, reports)


def compute_arrival_delays(
    df: DataFrame,
    event_time: str,
    loaded_at: str,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute daily arrival delays in whole seconds, to help size a load's lookback window.

    Returns ``event_day``, the exact ``event_count`` and ``max_delay``, and the named quantiles.
    Quantiles are approximated with fixed-size sketches and have a relative rank error of at most
    ``rank_error`` within each day.
    """
    delay = date_diff("second", event_time, loaded_at)
    estimates = F.percentile_approx(
        delay, list(quantiles.values()), round(1 / rank_error)
    )
    return (
        df.filter(as_column(event_time).isNotNull())
        .groupBy(as_column(event_time).cast("date").alias("event_day"))
        .agg(
            F.count("*").alias("event_count"),
            F.max(delay).alias("max_delay"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
