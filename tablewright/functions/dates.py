"""Calendar arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc`` and ``timestamp_diff`` convert through the session time zone, which shifts
timestamps around daylight saving time transitions. These functions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, as_column, require_choice

MICROSECONDS_PER_UNIT = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60 * 1_000_000,
    "hour": 3_600 * 1_000_000,
    "day": 86_400 * 1_000_000,
    "week": 7 * 86_400 * 1_000_000,
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
UNITS = (*MICROSECONDS_PER_UNIT, *MONTHS_PER_UNIT)

# An offset of more years than this is out of range for any start date.
_CALENDAR_YEARS = 10_000


def current_utc() -> Column:
    """Return the query start time in UTC as ``TIMESTAMP_NTZ``, for use as a load timestamp."""
    return F.expr(
        "timestampadd(MICROSECOND, unix_micros(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"
    )


def date_add(
    unit: Column | str, amount: ColumnOrName | int, timestamp: ColumnOrName
) -> Column:
    """Add ``amount`` units to ``timestamp``, returning null outside the years 1 to 9999.

    Adding months or years preserves the day of the month, clamped to the end of shorter months.
    ``unit`` can be a constant or a column. Unknown units in a column produce null.
    """
    if isinstance(unit, str):
        require_choice(unit, UNITS, "unit")
    amount = (F.lit(amount) if isinstance(amount, int) else as_column(amount)).cast(
        "bigint"
    )

    def add_offset(
        base_unit: str, unit_sizes: dict[str, int], units_per_year: int
    ) -> Column:
        entries = ", ".join(
            f"'{name}', {unit_size}L" for name, unit_size in unit_sizes.items()
        )
        unit_size = F.expr(f"map({entries})")[unit]
        max_amount = _integer_divide(F.lit(_CALENDAR_YEARS * units_per_year), unit_size)
        offset = F.when(amount.between(-max_amount, max_amount), amount * unit_size)
        return F.timestamp_add(base_unit, offset, _to_timestamp_ntz(timestamp))

    shifted = F.coalesce(
        add_offset(
            "MICROSECOND", MICROSECONDS_PER_UNIT, 366 * MICROSECONDS_PER_UNIT["day"]
        ),
        add_offset("MONTH", MONTHS_PER_UNIT, 12),
    )
    return F.when(F.year(shifted).between(1, 9999), shifted)


def date_diff(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero.

    This measures elapsed time, not the number of calendar boundaries crossed.
    """
    require_choice(unit, UNITS, "unit")
    start = _to_timestamp_ntz(start)
    end = _to_timestamp_ntz(end)
    if unit in MICROSECONDS_PER_UNIT:
        return _integer_divide(end - start, F.expr(f"INTERVAL 1 {unit}"))
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    start_offset = start - period_start("month", start)
    end_offset = end - period_start("month", end)
    whole_months = (
        F.when((months > 0) & (end_offset < start_offset), months - 1)
        .when((months < 0) & (end_offset > start_offset), months + 1)
        .otherwise(months)
    )
    return _integer_divide(whole_months, F.lit(MONTHS_PER_UNIT[unit]))


def period_start(unit: str, timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of its period. Weeks begin on Monday."""
    require_choice(unit, UNITS, "unit")
    day = as_column(timestamp).cast("date")
    if unit == "week" or unit in MONTHS_PER_UNIT:
        return _to_timestamp_ntz(F.trunc(day, unit))
    if unit == "day":
        return _to_timestamp_ntz(day)
    return F.timestamp_add(
        unit, date_diff(unit, day, timestamp), _to_timestamp_ntz(day)
    )


def period_last_day(unit: str, timestamp: ColumnOrName) -> Column:
    """Return the last day of the month, quarter or year containing ``timestamp``."""
    require_choice(unit, MONTHS_PER_UNIT, "unit")
    first_day = F.trunc(as_column(timestamp).cast("date"), unit)
    return F.last_day(F.add_months(first_day, MONTHS_PER_UNIT[unit] - 1))


def _to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("timestamp_ntz")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
