"""Check and foreign key constraints, which are reported on but not enforced."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.columns import Names, all_of, as_column, as_tuple, quoted
from tablewright.plans import Inputs
from tablewright.skew import skew_join_aggregate


@dataclass(frozen=True)
class CheckConstraint:
    """A SQL condition that must not be false for any row. A null result is not a violation."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key referencing the input table ``parent``. Keys containing a null are skipped."""

    name: str
    columns: Names
    parent: str
    parent_columns: Names


def count_violations(
    df: DataFrame,
    constraints: Sequence[CheckConstraint | ForeignKey],
    parents: Inputs,
    by: Names = (),
) -> DataFrame:
    """Count the violations of all constraints in a single pass over ``df``.

    Returns one row per ``by`` group and ``constraint_name``, with ``checked_rows`` and
    ``violations``.
    """
    results = []
    for index, constraint in enumerate(constraints):
        if isinstance(constraint, CheckConstraint):
            is_violation = ~F.expr(constraint.condition)
        else:
            join_keys, match_flag = as_tuple(constraint.columns), f"_found{index}"
            parent_df = parents[constraint.parent]
            keys_df = parent_df.select(
                *map(quoted, as_tuple(constraint.parent_columns))
            ).toDF(*join_keys)
            df = skew_join_aggregate(
                df, keys_df.distinct().withColumn(match_flag, F.lit(True)), join_keys
            )
            key_not_null = all_of(as_column(name).isNotNull() for name in join_keys)
            is_violation = key_not_null & F.col(match_flag).isNull()
        results.append(
            F.struct(
                F.lit(constraint.name).alias("constraint_name"),
                F.count("*").alias("checked_rows"),
                F.count_if(is_violation).alias("violations"),
            )
        )
    group_columns = [quoted(name) for name in as_tuple(by)]
    counts_df = df.groupBy(group_columns).agg(F.array(results).alias("_results"))
    return counts_df.select(*group_columns, F.inline("_results"))
