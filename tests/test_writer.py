"""Tests for publishing tables and views, including crash recovery at each commit step."""

import itertools

import pytest
from pyspark.errors import AnalysisException

from tablewright.errors import ConfigError, InvalidTargetError, IncompleteCommitError
from tablewright.operators.build import build_table, build_temporary_table, build_view
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.quality.data_tests import not_null, run_tests
from tablewright.quality.profile import profile_catalog
from tablewright.session import new_scratch_path, unique_name
from tablewright.sources.external import register_source
from tablewright.warehouse import Database, Layout, Partitioning, Writer
from tablewright.warehouse.files import FileSystemClient
from tests.support import (
    JOB_FAILURE,
    SimulatedCrash,
    assert_rows,
    to_multiset,
    with_failing_column,
    list_relation_names,
)

PARTITIONED_BY_GROUP = Layout(Partitioning("grp"))


def run_with_injected_failure(operation, failure_step, spark, monkeypatch, once=False):
    """Run ``operation`` with an injected failure and return whether it failed.

    Simulate a process crash at commit step ``failure_step``. With ``once``, only that step fails.
    """
    step_counter = itertools.count()

    def inject_failure(func, is_commit_step=lambda *args: True):
        def wrapper(*args):
            if (
                is_commit_step(*args)
                and (current_step := next(step_counter)) >= failure_step
            ):
                if not once:
                    raise SimulatedCrash
                if current_step == failure_step:
                    raise OSError("made to fail")
            return func(*args)

        return wrapper

    with monkeypatch.context() as patcher:
        patcher.setattr(
            spark,
            "sql",
            inject_failure(spark.sql, lambda sql: sql.startswith(("ALTER", "DROP"))),
        )
        patcher.setattr(FileSystemClient, "move", inject_failure(FileSystemClient.move))
        try:
            operation()
        except (SimulatedCrash, OSError):
            return True
    return False


def test_tables_and_views_replace_each_other(database, table):
    build_view(table, "SELECT 1 AS id")
    dependent_view = build_view(
        database["dependent"], f"SELECT id * 10 AS id FROM {table}"
    )
    build_table(table, table.read().selectExpr("id + 1 AS id"))
    build_table(table, table.read().selectExpr("id + 1 AS id"))
    assert table.kind() == "table"
    assert_rows(dependent_view, [(30,)])
    build_view(table, "SELECT 4 AS id")
    assert table.kind() == "view"
    assert_rows(dependent_view, [(40,)])
    assert list_relation_names(database) == ["dependent", "target"]


def test_failed_rebuild_preserves_rows_and_next_build_cleans_up(database, table, frame):
    df = frame("id INT", (1,))
    build_table(table, df)
    with pytest.raises(JOB_FAILURE):
        build_table(table, with_failing_column(df))
    assert_rows(table, [(1,)])
    assert database.relations() == [table]
    with pytest.raises(AnalysisException):
        build_view(table, f"SELECT * FROM {table}")
    assert_rows(table, [(1,)])
    assert list_relation_names(database) == ["target"]


def test_replace_is_atomic_after_crash_recovery(spark, database, table, monkeypatch):
    build_table(table, spark.sql("SELECT -1 AS version"))
    for step in itertools.count():
        before, df = to_multiset(table), spark.sql(f"SELECT {step} AS version")
        if not run_with_injected_failure(
            lambda: build_table(table, df), step, spark, monkeypatch
        ):
            break
        Writer(table)
        assert to_multiset(table) in (before, to_multiset([(step,)]))
        assert list_relation_names(database) == ["target"]
    assert step == 3


def test_patch_is_atomic_after_crash_recovery(
    spark, database, table, frame, monkeypatch
):
    build_table(
        table,
        frame("grp INT, version INT", (1, -1), (2, -1), (3, -1)),
        PARTITIONED_BY_GROUP,
    )
    expected = [(1, -1), (2, -1), (3, -1)]
    outcomes = set()
    for step in itertools.count():
        df = frame("grp INT, version INT", (1, step), (2, step))
        patch, notes = Writer(table).patch, {"version": str(step)}
        if not run_with_injected_failure(
            lambda: patch(df, [1], notes), step, spark, monkeypatch
        ):
            break
        applied = Writer(table).note("version") == str(step)
        if applied:
            expected = [(1, step), *expected[1:], (2, step)]
        outcomes.add(applied)
        assert_rows(table, expected)
        assert list_relation_names(database) == ["target"]
    assert outcomes == {True, False}


@pytest.mark.parametrize(
    ("load", "after"),
    [
        (LoadConfig(), [(1, 1), (2, 2), (2, 3), (3, 4), (2, 1), (3, 2), (4, 5)]),
        (LoadConfig(DeleteByKey("id")), [(2, 3), (3, 4), (2, 1), (3, 2), (4, 5)]),
    ],
)
@pytest.mark.parametrize("layout", [PARTITIONED_BY_GROUP, None])
def test_failed_commit_rolls_back_and_retry_loads_exactly_once(
    spark, table, frame, monkeypatch, layout, load, after
):
    before, batch = [(1, 1), (2, 2), (2, 3), (3, 4)], [(2, 1), (3, 2), (4, 5)]
    build_table(table, frame("grp INT, id INT", *before), layout)
    batch = frame("grp INT, id INT", *batch)
    for step in itertools.count():
        if not run_with_injected_failure(
            lambda: load_batch(table, batch, load), step, spark, monkeypatch, once=True
        ):
            break
        assert_rows(spark.sql(f"SELECT grp, id FROM {table}"), before)
    assert step >= 2
    assert_rows(table, after)


def test_incomplete_commit_blocks_reads_until_recovery(
    spark, table, frame, monkeypatch
):
    build_table(table, frame("grp INT, id INT", (1, 1), (2, 2)), PARTITIONED_BY_GROUP)
    batch_df = frame("grp INT, id INT", (2, 1), (1, 2))
    assert run_with_injected_failure(
        lambda: load_batch(table, batch_df, LoadConfig(DeleteByKey("id"))),
        4,
        spark,
        monkeypatch,
    )
    with pytest.raises(IncompleteCommitError):
        table.read()
    Writer(table)
    assert_rows(table, [(1, 1), (2, 2)])


def test_open_registers_existing_tables_from_storage(spark, frame, tmp_path):
    (tmp_path / "not_ours").mkdir()
    original_table = Database.open(spark, unique_name("first"), str(tmp_path))["pages"]
    layout = Layout(Partitioning("grp"), sort_key="url")
    build_table(
        original_table, frame("grp INT, url STRING", (1, "a"), (2, "b")), layout
    )
    Writer(original_table).patch(
        frame("grp INT, url STRING, n INT", (2, "c", 5)), [2], {"progress": "2"}
    )

    database = Database.open(spark, unique_name("second"), str(tmp_path))
    table = database["pages"]
    assert database.relations() == [table]
    assert (table.describe().layout, table.describe().notes) == (
        layout,
        {"progress": "2"},
    )
    assert_rows(table, [(1, "a", None), (2, "c", 5)])
    Writer(table).patch(frame("grp INT, url STRING, n INT", (3, "d", 6)), [1])
    assert_rows(build_table(table, table.read().select("url")), [("c",), ("d",)])
    with pytest.raises(ConfigError):
        Database.open(spark, database.name, str(tmp_path / "elsewhere"))


def test_database_location_supports_special_characters(spark, frame, tmp_path):
    name = unique_name("spaced")
    location = str(tmp_path / "a b%20é")
    Database.open(spark, name, location)
    table = Database.open(spark, name, location)["parts"]
    for version in (1, 2):
        build_table(
            table,
            frame("grp INT, version INT", (1, version), (2, version)),
            PARTITIONED_BY_GROUP,
        )
    Writer(table).patch(frame("grp INT, version INT", (2, 3), (3, 3)), [2])
    assert_rows(table, [(1, 2), (2, 3), (3, 3)])
    assert_rows(Database.open(spark, unique_name("again"), location)["parts"], table)


def test_view_ctes_leave_no_extra_relations(database, table):
    ctes = {
        "base": "SELECT 1 AS id",
        "twice": "SELECT * FROM base UNION ALL SELECT * FROM base",
    }
    build_view(table, "SELECT * FROM twice -- both copies", ctes)
    assert_rows(table, [(1,), (1,)])
    assert list_relation_names(database) == ["target"]


def test_quoted_column_names_and_nested_types_round_trip(spark, table):
    df = spark.sql(
        "SELECT 1 AS `from`, array(2) AS `a.b c`, named_struct('x y', 3) AS `d``e`"
    )
    stored_df = build_table(table, df, Layout(sort_key="from")).read()
    assert (stored_df.dtypes, stored_df.collect()) == (df.dtypes, df.collect())
    batch_df = spark.sql("SELECT map('k', 4) AS `f.g`, 2 AS `FROM`")
    load_batch(table, batch_df, LoadConfig(on_schema_change="append_new_columns"))
    assert sorted(table.read().collect()) == [
        (1, [2], (3,), None),
        (2, None, None, {"k": 4}),
    ]


def test_dropping_external_source_preserves_files(table, frame, tmp_path):
    path = tmp_path / "a source"
    frame("id INT", (1,)).write.parquet(str(path))
    register_source(table, str(path))
    assert_rows(register_source(table, str(path)), [(1,)])
    with pytest.raises(InvalidTargetError):
        register_source(table, str(tmp_path))
    table.drop()
    assert list(path.glob("*.parquet"))


@pytest.mark.parametrize("schema", [None, "grp INT, id INT"])
def test_register_source_refreshes_partitions(database, table, frame, tmp_path, schema):
    def append_rows(*rows):
        frame("id INT, grp INT", *rows).write.parquet(
            str(tmp_path), "append", partitionBy="grp"
        )

    append_rows((1, 1), (None, 2))
    register_source(table, str(tmp_path), schema)
    view = build_view(database["staged"], f"SELECT * FROM {table}")
    assert_rows(view, [(1, 1), (None, 2)])
    append_rows((None, 1), (3, None))
    register_source(table, str(tmp_path), schema)
    assert_rows(view, [(1, 1), (None, 2), (None, 1), (3, None)])
    assert profile_catalog([table]).first().row_count == 4
    assert run_tests([not_null(view, "id")]).first().failures == 2
    frame("id INT, grp INT", (4, 2)).write.parquet(
        str(tmp_path), "overwrite", partitionBy="grp"
    )
    assert_rows(register_source(table, str(tmp_path), schema), [(4, 2)])


def test_register_source_discovers_partition_added_to_empty_source(
    table, frame, tmp_path
):
    assert_rows(register_source(table, str(tmp_path), "id INT, grp INT"), [])
    frame("id INT, grp INT", (1, 2)).write.parquet(
        str(tmp_path), "append", partitionBy="grp"
    )
    assert_rows(register_source(table, str(tmp_path)), [(1, 2)])


def test_temporary_table_is_materialized_once_and_cannot_be_replicated(spark):
    name = unique_name("temporary")
    stored_df = build_temporary_table(
        name, spark.sql("SELECT current_timestamp() AS at")
    )
    assert stored_df.collect() == spark.table(name).collect()
    with pytest.raises(ConfigError):
        build_temporary_table(name, stored_df, Layout(replicated=True))


def test_scratch_path_uses_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", lambda name, default: "hdfs://cluster/shared/"
    )
    assert new_scratch_path(spark, "x").startswith(
        "hdfs://cluster/shared/tablewright/x_"
    )
    monkeypatch.setattr(spark.conf, "get", lambda name, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", pytest.fail)
    assert "/tablewright-" in new_scratch_path(spark, "x")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ConfigError):
        new_scratch_path(spark, "x")
