"""Timestamps, calendar periods and half-open time ranges.

All timestamps are timezone-naive UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, all_of, as_column, require_choice
from tablewright.errors import ConfigError

TimeLike = datetime | date | str

PERIODS = ("hour", "day", "month", "year")

_ONE_MICROSECOND = timedelta(microseconds=1)


def as_utc(moment: TimeLike) -> datetime:
    """Convert a datetime, date or ISO 8601 string to a naive UTC datetime, applying any offset."""
    if not isinstance(moment, datetime):
        moment = datetime.fromisoformat(str(moment))
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def time_literal(moment: TimeLike | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    sql_literal = "NULL" if moment is None else f"'{as_utc(moment)}'"
    return F.expr(f"CAST({sql_literal} AS TIMESTAMP_NTZ)")


def floor_to_period(moment: datetime, period: str, shift: int = 0) -> datetime:
    """Truncate ``moment`` to the start of its period, then add ``shift`` periods."""
    require_choice(period, PERIODS, "period")
    if period == "hour":
        return moment.replace(minute=0, second=0, microsecond=0) + timedelta(
            hours=shift
        )
    if period == "day":
        return datetime(moment.year, moment.month, moment.day) + timedelta(days=shift)
    if period == "month":
        year, month = divmod(moment.year * 12 + moment.month - 1 + shift, 12)
        return datetime(year, month + 1, 1)
    return datetime(moment.year + shift, 1, 1)


def period_number(moment: datetime, period: str) -> int:
    """Return the start of the period containing ``moment`` as a yyyyMMddHH integer."""
    return int(f"{floor_to_period(moment, period):%Y%m%d%H}")


def period_number_column(column: Column, period: str) -> Column:
    """Compute ``period_number`` for a date or timestamp column, preserving nulls."""
    require_choice(period, PERIODS, "period")
    year = F.year(column).cast("bigint")
    month = 1 if period == "year" else F.month(column)
    day = F.day(column) if period in ("day", "hour") else 1
    hour = F.hour(column.cast("timestamp_ntz")) if period == "hour" else 0
    return ((year * 100 + month) * 100 + day) * 100 + hour


@dataclass(init=False)
class TimeRange:
    """The half-open time range ``[start, end)``. Either bound may be omitted."""

    start: datetime | None
    end: datetime | None

    def __init__(self, start: TimeLike | None = None, end: TimeLike | None = None):
        self.start = None if start is None else as_utc(start)
        self.end = None if end is None else as_utc(end)
        if self.start and self.end and self.end < self.start:
            raise ConfigError(
                f"the range ends at {self.end}, before its start at {self.start}"
            )

    @property
    def is_unbounded(self) -> bool:
        return self.start is None and self.end is None

    def contains(self, column: ColumnOrName) -> Column:
        """Build a range filter on ``column``, using plain comparisons for predicate pushdown."""
        column, predicates = as_column(column), []
        if self.start:
            predicates.append(column >= time_literal(self.start))
        if self.end:
            predicates.append(column < time_literal(self.end))
        return all_of(predicates)

    def overlapping(self, period_numbers: Iterable[int], period: str) -> list[int]:
        """Filter ``period_numbers`` to the periods that overlap this range."""
        first = period_number(self.start, period) if self.start else float("-inf")
        last = (
            period_number(self.end - _ONE_MICROSECOND, period)
            if self.end
            else float("inf")
        )
        return [number for number in period_numbers if first <= number <= last]

    def in_whole(self, period: str) -> TimeRange:
        """Return this range expanded at both ends to period boundaries."""
        return TimeRange(
            self.start and floor_to_period(self.start, period),
            self.end and floor_to_period(self.end - _ONE_MICROSECOND, period, shift=1),
        )

    def split(self, period: str, periods_per_chunk: int | None = 1) -> list[TimeRange]:
        """Split into consecutive ranges at period boundaries; ``None`` disables splitting."""
        if self.start is None or self.end is None:
            raise ConfigError("only a range with both bounds can be split")
        if periods_per_chunk is not None and periods_per_chunk < 1:
            raise ConfigError(
                f"a piece needs at least one period, not {periods_per_chunk}"
            )
        chunks, start = [], self.start
        while start < self.end:
            boundary = (
                floor_to_period(start, period, periods_per_chunk)
                if periods_per_chunk
                else self.end
            )
            chunks.append(TimeRange(start, min(boundary, self.end)))
            start = boundary
        return chunks


class PeriodSet:
    """A set of whole periods that need not be contiguous, such as days with late-arriving data."""

    is_unbounded = False

    def __init__(self, period: str, timestamps: Iterable[TimeLike]):
        self.period = period
        self.starts = sorted(
            {floor_to_period(as_utc(timestamp), period) for timestamp in timestamps}
        )

    def __len__(self) -> int:
        return len(self.starts)

    def contains(self, column: ColumnOrName) -> Column:
        """Build a membership filter that includes the enclosing range to allow data skipping."""
        if not self.starts:
            return F.lit(False)
        enclosing_range = TimeRange(self.starts[0], self._range(self.starts[-1]).end)
        period_numbers = [period_number(start, self.period) for start in self.starts]
        return enclosing_range.contains(column) & period_number_column(
            as_column(column), self.period
        ).isin(period_numbers)

    def overlapping(self, period_numbers: Iterable[int], period: str) -> list[int]:
        """Filter ``period_numbers`` to the periods that overlap this set."""
        period_numbers = list(period_numbers)
        ranges = map(self._range, self.starts)
        return sorted(
            {
                number
                for time_range in ranges
                for number in time_range.overlapping(period_numbers, period)
            }
        )

    def _range(self, start: datetime) -> TimeRange:
        is_max_period = start == floor_to_period(datetime.max, self.period)
        return TimeRange(
            start, None if is_max_period else floor_to_period(start, self.period, 1)
        )


TimeSelection = TimeRange | PeriodSet
