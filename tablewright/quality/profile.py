"""Column profiling for tables and views, in a single pass over each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.columns import quoted, sql_string
from tablewright.errors import ConfigError
from tablewright.warehouse import Database, Relation

# 2^14 registers give a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def profile_catalog(relations: Sequence[Relation]) -> DataFrame:
    """Profile the relations and return one row per column.

    The result has ``database_name``, ``relation_name``, ``kind``, ``column_name``, ``column_index``
    (1-based), ``column_type``, ``column_comment``, ``row_count`` and ``null_count``. Names are
    lowercased.
    """
    if not relations:
        raise ConfigError("there are no relations to describe")
    return reduce(DataFrame.union, map(_profile_relation, relations))


def compare_databases(databases: Mapping[str, Database]) -> DataFrame:
    """Return the ``profile_catalog`` of each labeled database, with schema drift flagged.

    Columns are matched by relation name and column name. ``drift`` is ``only_here`` if no other
    database has the column, ``retyped`` if the types differ, and ``same`` otherwise.
    """
    profiles = [
        profile_catalog(relations).withColumn("database_name", F.lit(label))
        for label, database in databases.items()
        if (relations := database.relations())
    ]
    if not profiles:
        raise ConfigError("there are no relations to describe")
    column_window = Window.partitionBy("relation_name", "column_name")
    drift = (
        F.when(F.count("*").over(column_window) == 1, "only_here")
        .when(F.size(F.collect_set("column_type").over(column_window)) > 1, "retyped")
        .otherwise("same")
    )
    return reduce(DataFrame.union, profiles).withColumn("drift", drift)


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with an exact ``value_count`` and a ``distinct_estimate``.

    Nulls are excluded. Only HyperLogLog sketches of a few kilobytes are shuffled.
    """
    select_lists = []
    for name in df.columns:
        hash_expr = (
            f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END"
        )
        select_lists.append(
            f"{sql_string(name)} AS column_name, count({quoted(name)}) AS value_count, "
            f"hll_sketch_estimate(hll_sketch_agg({hash_expr}, {_HLL_LG_CONFIG_K})) AS distinct_estimate"
        )
    return _aggregate_and_unpivot(df, select_lists)


def _profile_relation(relation: Relation) -> DataFrame:
    df = relation.read()
    kind = relation.kind()
    select_lists = []
    for index, field in enumerate(df.schema, start=1):
        select_lists.append(
            f"{sql_string(relation.database.lower())} AS database_name, "
            f"{sql_string(relation.name.lower())} AS relation_name, '{kind}' AS kind, "
            f"{sql_string(field.name.lower())} AS column_name, {index} AS column_index, "
            f"{sql_string(field.dataType.simpleString())} AS column_type, "
            f"nullif({sql_string(field.metadata.get('comment', ''))}, '') AS column_comment, "
            f"count(*) AS row_count, count(*) - count({quoted(field.name)}) AS null_count"
        )
    return _aggregate_and_unpivot(df, select_lists)


def _aggregate_and_unpivot(df: DataFrame, select_lists: Iterable[str]) -> DataFrame:
    """Evaluate several lists of aggregates in a single aggregation and return one row per list."""
    structs = F.array(
        [F.expr(f"struct({select_list})") for select_list in select_lists]
    )
    return df.agg(structs.alias("entries")).select(F.inline("entries"))
