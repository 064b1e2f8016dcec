"""Data tests. Each test is a query for failing rows and passes only if it returns none."""

from __future__ import annotations

import logging
from collections import ChainMap, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tablewright.columns import quoted, quoted_list, require_choice, sql_string
from tablewright.errors import ConfigError, ChangeRejectedError
from tablewright.session import create_report_df, run_concurrently
from tablewright.warehouse import Database, Relation, Writer
from tablewright.warehouse.layout import PARTITION_COLUMN

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "model_name STRING, column_name STRING, test_name STRING, failures BIGINT, status STRING"


@dataclass(frozen=True, eq=False)
class DataTest:
    """A data test defined by an arbitrary query.

    The factory functions below create the common tests. They check the rows matching the SQL
    predicate ``where`` and forward any other options to this class.

    Attributes:
        name: What the test checks.
        model: The relation under test.
        query: A SQL query or DataFrame that returns the failing rows.
        column: The column under test, if any.
        failures: The SQL aggregate that computes the failure count from the failing rows.
        store_as: Store the failing rows as a ``table``, or as a ``view`` that stays up to date.
        row_condition: For a row-level test, a SQL predicate that matches failing rows.
            All row-level tests of a model are evaluated in a single scan.
        tolerated: The maximum failure count that results in ``warn`` instead of ``fail``.
    """

    name: str
    model: Relation
    query: str | DataFrame
    column: str | None = None
    failures: str = "count(*)"
    store_as: str | None = None
    row_condition: str | None = None
    tolerated: float = 0

    def __post_init__(self) -> None:
        if self.store_as is not None:
            require_choice(self.store_as, ("table", "view"), "store_as")
        if self.store_as == "view" and not isinstance(self.query, str):
            raise ConfigError("only a test written in SQL can be stored as a view")

    @property
    def full_name(self) -> str:
        """The name of the table or view that stores the failing rows."""
        raw_name = "_".join(filter(None, [self.name, self.model.name, self.column]))
        return "".join(
            c if c.isascii() and c.isalnum() else "_" for c in raw_name.lower()
        )

    def offending_rows(self) -> DataFrame:
        """Return the failing rows without the partition column that ``SELECT *`` exposes."""
        df = (
            self.model.spark.sql(self.query)
            if isinstance(self.query, str)
            else self.query
        )
        return df.drop(PARTITION_COLUMN)

    def status(self, failure_count: int | None) -> str:
        """Return the status for a failure count, where ``None`` means the test could not run."""
        if failure_count is None:
            return "error"
        if failure_count == 0:
            return "pass"
        return "warn" if failure_count <= self.tolerated else "fail"


def expect_no_rows(
    model: Relation, name: str, condition: str, where: str = "true", **options
) -> DataTest:
    """Create a test that returns each row matching the SQL ``condition`` as a failure."""
    condition = f"({condition}) AND ({where})"
    query = f"SELECT * FROM {model} WHERE {condition}"
    return DataTest(name, model, query, row_condition=condition, **options)


def not_null(model: Relation, column: str, where: str = "true", **options) -> DataTest:
    """Create a test that returns each row where ``column`` is null as a failure."""
    return expect_no_rows(
        model, "not_null", f"{quoted(column)} IS NULL", where, column=column, **options
    )


def unique(model: Relation, column: str, where: str = "true", **options) -> DataTest:
    """Create a test with one failure (``value``, ``row_count``) per duplicated non-null value."""
    query = (
        f"SELECT * FROM ({_value_counts_sql(model, column, where)}) WHERE row_count > 1"
    )
    return DataTest("unique", model, query, column, **options)


def accepted_values(
    model: Relation,
    column: str,
    values: Iterable[str | int],
    where: str = "true",
    **options,
) -> DataTest:
    """Create a test with one failure (``value``, ``row_count``) per unlisted non-null value."""
    values_sql = ", ".join(
        sql_string(v) if isinstance(v, str) else str(v) for v in values
    )
    query = f"SELECT * FROM ({_value_counts_sql(model, column, where)}) WHERE value NOT IN ({values_sql})"
    return DataTest("accepted_values", model, query, column, **options)


def relationships(
    model: Relation,
    column: str,
    parent: Relation,
    parent_column: str,
    where: str = "true",
    **options,
) -> DataTest:
    """Create a referential integrity test with one failure per row that has no match in ``parent``.

    The query returns ``value`` and ``row_count``. Nulls pass. Both sides are deduplicated before
    the join.
    """
    query = (
        f"SELECT * FROM ({_value_counts_sql(model, column, where)}) "
        f"ANTI JOIN (SELECT DISTINCT {quoted(parent_column)} AS value FROM {parent}) USING (value)"
    )
    return DataTest("relationships", model, query, column, "sum(row_count)", **options)


def run_tests(
    tests: Sequence[DataTest], failures_db: Database | None = None
) -> DataFrame:
    """Run the tests concurrently and return one report row per test.

    The columns are ``model_name``, ``column_name``, ``test_name``, ``failures`` and ``status``
    (``pass``, ``warn``, ``fail``, or ``error`` if the test cannot run). A failure or error in one
    test does not stop the others. Tests that store their failing rows overwrite the previous run's
    rows in ``failures_db``.
    """
    if not tests:
        raise ConfigError("there are no tests to run")
    stored_names = [test.full_name for test in tests if test.store_as]
    if stored_names and failures_db is None:
        raise ConfigError("storing failures needs a database")
    if len(set(stored_names)) < len(stored_names):
        raise ConfigError("two tests would store their failures under one name")
    scan_groups = defaultdict(list)
    for test in tests:
        scan_groups[
            test.model if test.row_condition and not test.store_as else test
        ].append(test)
    spark = tests[0].model.spark
    counts = ChainMap(
        *run_concurrently(
            spark, [partial(_run, g, failures_db) for g in scan_groups.values()]
        )
    )
    report_rows = [
        (
            test.model.name,
            test.column,
            test.name,
            counts[test],
            test.status(counts[test]),
        )
        for test in tests
    ]
    return create_report_df(spark, report_rows, _REPORT_SCHEMA)


def _run(
    tests: Sequence[DataTest], database: Database | None
) -> dict[DataTest, int | None]:
    """Return failure counts (``None`` on error) for one test or row-level tests sharing a scan."""
    try:
        return dict(zip(tests, _count_failures(tests, database).first(), strict=True))
    except (PySparkException, Py4JJavaError, ChangeRejectedError):
        if len(tests) > 1:
            return {test: _run([test], database)[test] for test in tests}
        logger.exception("test %s could not run", tests[0].full_name)
        return {tests[0]: None}


def _count_failures(tests: Sequence[DataTest], database: Database | None) -> DataFrame:
    if len(tests) > 1:
        return (
            tests[0]
            .model.read()
            .selectExpr([f"count_if({t.row_condition})" for t in tests])
        )
    [test] = tests
    failures_df = (
        _store_failures(test, database[test.full_name])
        if test.store_as
        else test.offending_rows()
    )
    return failures_df.selectExpr(f"zeroifnull(CAST({test.failures} AS BIGINT))")


def _store_failures(test: DataTest, relation: Relation) -> DataFrame:
    if test.store_as == "view":
        columns = quoted_list(test.offending_rows().columns)
        Writer(relation).replace_with_view(f"SELECT {columns} FROM (\n{test.query}\n)")
    else:
        Writer(relation).replace(test.offending_rows())
    return relation.read()


def _value_counts_sql(model: Relation, column: str, where: str) -> str:
    quoted_column = quoted(column)
    return (
        f"SELECT {quoted_column} AS value, count(*) AS row_count FROM {model} "
        f"WHERE {quoted_column} IS NOT NULL AND ({where}) GROUP BY {quoted_column}"
    )
