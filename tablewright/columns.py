"""Small helpers for column names and SQL text."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.errors import ConfigError

ColumnOrName = Column | str
Names = str | Sequence[str]
Condition = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that keywords, dots and spaces are safe."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def as_column(column: ColumnOrName) -> Column:
    """Resolve a string as a literal top-level column name, or return a Column unchanged."""
    return F.col(quoted(column)) if isinstance(column, str) else column


def as_expression(expression: Condition) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def as_tuple(values: str | Column | Iterable) -> tuple:
    """Normalize a single name or condition, or an iterable of them, to a tuple."""
    return (values,) if isinstance(values, (str, Column)) else tuple(values)


def all_of(conditions: Iterable[Condition]) -> Column:
    """Combine ``conditions`` with AND, returning a true literal if there are none."""
    predicates = [as_expression(condition) for condition in conditions]
    return reduce(operator.and_, predicates) if predicates else F.lit(True)


def is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` is false or null, i.e. for rows a DELETE would retain."""
    return ~condition.eqNullSafe(True)


def require_columns(
    available: Iterable[str], required: Iterable[str], option_name: str
) -> None:
    """Raise ``ConfigError`` if a required column is missing. Case-insensitive, like Spark."""
    available = list(available)
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ConfigError(
            f"{option_name} names {missing}, but the columns are {available}"
        )


def require_choice(value: str, choices: Iterable[str], option_name: str) -> None:
    """Raise ``ConfigError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ConfigError(
            f"{option_name} must be one of {', '.join(choices)}, not {value!r}"
        )
