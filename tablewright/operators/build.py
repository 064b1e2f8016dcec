"""Materialization of a model as a table or a view."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tablewright.columns import quoted
from tablewright.errors import ConfigError
from tablewright.quality.contracts import Contract
from tablewright.warehouse import Database, Layout, Relation, Writer


def build_table(
    table: Relation,
    rows: DataFrame,
    layout: Layout | None = None,
    contract: Contract | None = None,
) -> Relation:
    """Write ``rows`` as a table, replacing any table or view with the same name.

    The old relation stays readable until the new rows are written and validated against the
    contract and any unique index. On failure, it is left in place. The layout and the contract are
    persisted with the table and enforced on later writes.
    """
    Writer(table).replace(rows, layout, contract=contract)
    return table


def build_temporary_table(
    name: str, rows: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Materialize an intermediate result, register it as temp view ``name`` and return it."""
    if layout and layout.replicated:
        raise ConfigError("a temporary table cannot be replicated")
    temp_table = build_table(
        Database.scratch(rows.sparkSession, "temporary")[name], rows, layout
    )
    temp_table.read().createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def build_view(
    view: Relation,
    query: str,
    ctes: Mapping[str, str] | None = None,
    contract: Contract | None = None,
) -> Relation:
    """Create a view from a SQL query, replacing any table or view with the same name.

    ``ctes`` are named queries that ``query`` and later CTEs can reference. They are inlined in the
    view and never materialized. A contract validates only column names and types, not rows.
    """
    if ctes:
        cte_sql = ",\n".join(
            f"{quoted(name)} AS (\n{sql}\n)" for name, sql in ctes.items()
        )
        query = f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)"
    if contract:
        contract.conform(view.spark.sql(query))
    Writer(view).replace_with_view(query)
    return view
