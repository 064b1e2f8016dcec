"""Helpers shared by the tests."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.shop.sources import SCHEMAS, source_path
from tablewright.warehouse import Relation

JOB_FAILURE = (PySparkException, Py4JJavaError)


class SimulatedCrash(BaseException):
    """Raised to simulate the process being killed."""


def jan(day, hour=0, minute=0):
    return datetime(2020, 1, day, hour, minute)


def to_multiset(rows):
    """Convert a relation, DataFrame or list of rows to a multiset of tuples."""
    if isinstance(rows, Relation):
        rows = rows.read()
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert not extra and not missing, f"surplus {extra[:5]}, missing {missing[:5]}"


def with_failing_column(df):
    """Replace the last column with an expression of the same type that raises when evaluated."""
    last_field = df.schema[-1]
    return df.withColumn(
        last_field.name, F.raise_error("made to fail").cast(last_field.dataType)
    )


def list_data_files(relation, partitions=None):
    """Return the paths of a table's non-empty data files, optionally filtered by partition."""
    return {
        row[0]
        for row in relation.read(partitions).select(F.input_file_name()).collect()
    }


def list_relation_names(database):
    """Return the sorted relation names in a database, including internal tables."""
    relations = database.spark.sql(f"SHOW TABLES IN {database.name}").collect()
    return sorted(row.tableName for row in relations if not row.isTemporary)


def final_plan(df):
    """Execute the query and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r"== Initial Plan ==", plan)[0]


def capture_write_plans(monkeypatch):
    """Patch `insertInto` and return a list that collects each written DataFrame's physical plan."""
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_and_insert(writer, table):
        plans.append(final_plan(writer._df))
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_and_insert)
    return plans


def run_duckdb_query(sql, data_dir):
    """Query the shop tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_path(data_dir, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_jobs(spark, jobs, data_dir):
    """Run shop jobs concurrently and map each to a completed future of (column names, rows)."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}
