"""Type casts. On invalid input, lenient casts return null and strict casts raise an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tablewright.columns import ColumnOrName, as_column

# These patterns only check the format. The cast checks that the date or time is valid.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

_TYPE_FAMILIES = {
    "integer": IntegralType,
    "float": (FloatType, DoubleType),
    "decimal": DecimalType,
    "text": (StringType, CharType, VarcharType),
    "boolean": BooleanType,
    "date": DateType,
    "datetime": (TimestampNTZType, TimestampType),
}

# String formats that safe_cast accepts for each type family.
_SAFE_CAST_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "float": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "decimal": r"[+-]?[0-9]+(\.[0-9]+)?",
    "boolean": r"(?i)true|false|1|0",
    "date": DATE_PATTERN,
    "datetime": f"{DATE_PATTERN}([ T]{TIME_PATTERN})?",
}


def as_type(data_type: DataType | str) -> DataType:
    """Parse a DDL type string, or return a DataType unchanged."""
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def type_family(data_type: DataType | str) -> str:
    """Return the family of a type, regardless of its width.

    The result is one of integer, float, decimal, text, boolean, date, datetime or other.
    """
    data_type = as_type(data_type)
    families = (
        name
        for name, classes in _TYPE_FAMILIES.items()
        if isinstance(data_type, classes)
    )
    return next(families, "other")


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def safe_cast(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast user-entered text to ``data_type``, returning null if it is malformed.

    Surrounding spaces are ignored. This is stricter than ``try_cast``, which suits already typed
    columns: ``2020`` is not a date and ``y`` is not a boolean. Strings are never truncated.
    """
    text = as_column(text)
    data_type = as_type(data_type)
    pattern = _SAFE_CAST_PATTERNS.get(type_family(data_type))
    if pattern is None:
        return text.try_cast(data_type)
    text = F.trim(text)
    return F.when(matches_pattern(text, pattern), text.try_cast(data_type))


def strict_cast(value: ColumnOrName, data_type: DataType | str) -> Column:
    """Cast ``value`` to ``data_type``, failing the job on invalid input regardless of ANSI mode."""
    value = as_column(value)
    data_type = as_type(data_type)
    return _raise_on_failed_cast(value.try_cast(data_type), value, data_type)


def lossless_cast(
    value: ColumnOrName, source_type: DataType, target_type: DataType
) -> Column:
    """Cast like ``strict_cast``, but also fail on rounding, truncation or ambiguous input.

    Strings must match the format of ``target_type``. Other values must be unchanged by a
    round-trip cast.
    """
    value = as_column(value)
    converted = value.try_cast(target_type)
    target_family = type_family(target_type)
    if type_family(source_type) == "text":
        pattern = _SAFE_CAST_PATTERNS.get(target_family)
        if target_family == "decimal":
            pattern = rf"[+-]?[0-9]+(\.[0-9]{{0,{target_type.scale}}}0*)?"
        is_lossless = (
            matches_pattern(F.trim(value), pattern)
            if pattern and target_family != "float"
            else F.lit(True)
        )
    elif (
        target_family == "text"
        or source_type == NullType()
        or "map<" in source_type.simpleString()
    ):
        is_lossless = F.lit(True)
    else:
        is_lossless = converted.try_cast(source_type) == value
    return _raise_on_failed_cast(F.when(is_lossless, converted), value, target_type)


def bool_to_text(flag: ColumnOrName) -> Column:
    """Convert a boolean or numeric flag to the string ``true`` or ``false``, preserving nulls."""
    return as_column(flag).cast("boolean").cast("string")


def _raise_on_failed_cast(
    converted: Column, value: Column, data_type: DataType
) -> Column:
    error_message = F.concat(
        value.cast("string"), F.lit(f" does not convert to {data_type.simpleString()}")
    )
    return F.coalesce(
        converted, F.when(value.isNotNull(), F.raise_error(error_message))
    )
