"""Column functions for models, built from native Spark expressions with no Python UDFs."""

from tablewright.functions.aggregates import count_true, sum_for_category
from tablewright.functions.casts import (
    bool_to_text,
    safe_cast,
    strict_cast,
    type_family,
)
from tablewright.functions.dates import (
    current_utc,
    date_add,
    date_diff,
    period_last_day,
    period_start,
)
from tablewright.functions.json_text import is_json
from tablewright.functions.text import hash_fields, hash_value, split_part

__all__ = [
    "bool_to_text",
    "count_true",
    "current_utc",
    "date_add",
    "date_diff",
    "hash_fields",
    "hash_value",
    "is_json",
    "period_last_day",
    "period_start",
    "safe_cast",
    "split_part",
    "strict_cast",
    "sum_for_category",
    "type_family",
]
