"""The types of CSV fields: inferring them from all values, and reading text as a declared type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tablewright.columns import quoted
from tablewright.functions.casts import DATE_FORM, TIME_FORM, has_form, type_family

_INTEGER_FORM = r"-?[0-9]{1,18}"
_NUMBER_FORM = r"-?[0-9]+(\.[0-9]+)?"
_BOOLEAN_FORM = r"(?i)true|false"
_MAX_DECIMAL_DIGITS = 38

# The kinds of column from the narrowest on, each with the kinds of value that it can hold.
_KINDS = {
    "integer": {"integer"},
    "number": {"integer", "number"},
    "boolean": {"boolean"},
    "date": {"date"},
    "datetime": {"date", "datetime"},
}
_STORED_AS = {
    "integer": LongType(),
    "number": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "text": StringType(),
}


@dataclass(frozen=True)
class InferredColumn:
    """``kind`` is integer, number, boolean, date, datetime or text; ``data_type`` stores it.

    Numbers are stored as decimals, or as written if they need more digits than a decimal has.
    """

    name: str
    kind: str
    data_type: DataType
    value_count: int


def infer_types(texts: DataFrame) -> list[InferredColumn]:
    """The narrowest type that fits every non-null value, for each text column.

    No value is skipped, so a load with these types cannot fail. A column without values is text.
    """
    if not texts.columns:
        return []
    text = F.col("col")
    kind = (
        F.when(has_form(text, _INTEGER_FORM), "integer")
        .when(has_form(text, _NUMBER_FORM), "number")
        .when(has_form(text, _BOOLEAN_FORM), "boolean")
        .when(parse_field(text, DateType()).isNotNull(), "date")
        .when(parse_field(text, TimestampNTZType()).isNotNull(), "datetime")
        .otherwise("text")
    )
    before_point = F.length(F.substring_index(text, ".", 1))
    found = (
        texts.select(F.posexplode(F.array(*map(quoted, texts.columns))))
        .filter(text.isNotNull())
        .groupBy("pos", kind.alias("kind"))
        .agg(
            F.count("*").alias("value_count"),
            F.max(before_point - text.startswith("-").cast("int")).alias(
                "whole_digits"
            ),
            F.max(F.length(text) - before_point - 1).alias("fraction_digits"),
        )
        .collect()
    )
    return [
        _narrowest(name, [row for row in found if row.pos == position])
        for position, name in enumerate(texts.columns)
    ]


def parse_field(text: Column, data_type: DataType) -> Column:
    """The field as ``data_type``; null unless it is written exactly as such a value.

    Nothing is trimmed or rounded, and a date or time must exist.
    """
    family = type_family(data_type)
    if family == "decimal":
        whole = max(data_type.precision - data_type.scale, 1)
        fraction = data_type.scale
        form = rf"-?[0-9]{{1,{whole}}}" + (
            rf"(\.[0-9]{{1,{fraction}}})?" if fraction else ""
        )
    else:
        form = {
            "integer": _INTEGER_FORM,
            "boolean": _BOOLEAN_FORM,
            "date": DATE_FORM,
            "datetime": f"{DATE_FORM} {TIME_FORM}",
        }.get(family)
    value = text.try_cast(data_type)
    return F.when(has_form(text, form), value) if form else value


def _narrowest(name: str, found: list[Row]) -> InferredColumn:
    seen = {row.kind for row in found}
    kind = next(
        (kind for kind, holds in _KINDS.items() if seen and seen <= holds), "text"
    )
    data_type = _STORED_AS[kind]
    if kind == "number":
        scale = max(0, *(row.fraction_digits for row in found))
        precision = scale + max(row.whole_digits for row in found)
        if precision <= _MAX_DECIMAL_DIGITS:
            data_type = DecimalType(precision, scale)
    return InferredColumn(name, kind, data_type, sum(row.value_count for row in found))
