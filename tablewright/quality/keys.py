"""Primary and unique key checks. Each is a single aggregation that shuffles only the keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, as_tuple, quoted, require_columns
from tablewright.errors import ConstraintViolationError


@dataclass(frozen=True)
class Key:
    """A key constraint. Primary keys forbid nulls; unique keys skip rows with a null in the key."""

    name: str
    columns: Names
    primary: bool = False


def find_key_violations(df: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Return one row per key constraint and violating value.

    The result has ``constraint_name``, all key columns, ``problem`` (``null_key`` or
    ``duplicate``) and ``row_count``. Pass ``table.describe().keys`` to check a table's own keys.
    """
    reports = []
    for key in keys:
        has_null = _has_null(key.columns)
        is_violation = f"IF({has_null}, {key.primary}, row_count > 1)"
        labels = {
            "constraint_name": F.lit(key.name),
            "problem": F.expr(f"IF({has_null}, 'null_key', 'duplicate')"),
        }
        reports.append(
            _count_rows_by_key(df, key.columns).filter(is_violation).withColumns(labels)
        )
    columns = dict.fromkeys(
        quoted(name) for key in keys for name in as_tuple(key.columns)
    )
    report_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    )
    return report_df.select("constraint_name", *columns, "problem", "row_count")


def key_summary(df: DataFrame, columns: Names, within: Names = ()) -> DataFrame:
    """Summarize nulls and duplicates in the key ``columns``, overall or per ``within`` group.

    Returns ``source_rows``, ``null_key_rows`` (rows with a null in the key), ``repeated_keys``
    (duplicated non-null key values) and ``accepted`` (true if the last two counts are zero).
    """
    counts_df = _count_rows_by_key(df, as_tuple(within) + as_tuple(columns))
    return _summarize_key_counts(counts_df, as_tuple(within), _has_null(columns))


def key_summaries(
    df: DataFrame, keys: Mapping[str, Names], within: Names = ()
) -> DataFrame:
    """Compute ``key_summary`` for several keys, by ``key_name``, in one scan and aggregation."""
    columns = dict.fromkeys(name for key in keys.values() for name in as_tuple(key))
    key_structs = [
        F.struct(
            F.lit(key_name).alias("key_name"),
            F.expr(_has_null(key)).alias("_has_null"),
            F.struct(
                *(
                    F.when(F.lit(n in as_tuple(key)), F.col(quoted(n))).alias(n)
                    for n in columns
                )
            ).alias("_value"),
        )
        for key_name, key in keys.items()
    ]
    exploded_df = df.select(
        *map(quoted, as_tuple(within)), F.inline(F.array(*key_structs))
    )
    counts_df = _count_rows_by_key(exploded_df, exploded_df.columns)
    return _summarize_key_counts(
        counts_df, (*as_tuple(within), "key_name"), "_has_null"
    )


def require_unique(df: DataFrame, columns: Names, allow_nulls: bool = False) -> None:
    """Raise if the key ``columns`` have duplicates, or nulls when ``allow_nulls`` is false."""
    summary = key_summary(df, columns).first()
    metrics = ["repeated_keys"] if allow_nulls else ["null_key_rows", "repeated_keys"]
    if violations := {metric: summary[metric] for metric in metrics if summary[metric]}:
        raise ConstraintViolationError(
            f"{', '.join(as_tuple(columns))} is not a key", violations
        )


def _summarize_key_counts(
    counts_df: DataFrame, within: Sequence[str], has_null: str
) -> DataFrame:
    return (
        counts_df.groupBy(*map(quoted, within))
        .agg(
            F.expr("zeroifnull(sum(row_count)) AS source_rows"),
            F.expr(
                f"zeroifnull(sum(row_count) FILTER (WHERE {has_null})) AS null_key_rows"
            ),
            F.expr(f"count_if(row_count > 1 AND NOT {has_null}) AS repeated_keys"),
        )
        .withColumn("accepted", F.expr("null_key_rows = 0 AND repeated_keys = 0"))
    )


def _count_rows_by_key(df: DataFrame, columns: Names) -> DataFrame:
    require_columns(df.columns, as_tuple(columns), "the key")
    return df.groupBy(*map(quoted, as_tuple(columns))).agg(
        F.count("*").alias("row_count")
    )


def _has_null(columns: Names) -> str:
    return (
        "(" + " OR ".join(f"{quoted(name)} IS NULL" for name in as_tuple(columns)) + ")"
    )
