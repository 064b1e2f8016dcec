"""Tests that a table's contract, keys and layout are persisted and respected by later writes."""

import re

import pyarrow.parquet as pq
import pytest

from tablewright.errors import (
    ConstraintViolationError,
    InvalidTargetError,
    SchemaMismatchError,
)
from tablewright.history import Snapshot, apply_change_set, find_changes, run_snapshot
from tablewright.operators.audit import AuditTrail
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import (
    LoadConfig,
    load_batch,
    load_pending_batches,
)
from tablewright.operators.maintenance import truncate, update_where
from tablewright.quality.contracts import Contract
from tablewright.quality.data_tests import not_null, run_tests
from tablewright.quality.keys import find_key_violations
from tablewright.warehouse import Layout, Partitioning, Writer, shards
from tests.support import (
    JOB_FAILURE,
    assert_rows,
    list_data_files,
    jan,
    capture_write_plans,
)

ROW_SCHEMA = "id INT, value INT"
UPSERT_BY_ID = LoadConfig(DeleteByKey("id"))
PARTITIONED_BY_VALUE = Layout(Partitioning("value"))
LAYOUTS = [
    None,
    PARTITIONED_BY_VALUE,
    Layout(shard_key="id", shards=3),
    Layout(sort_key="value"),
]


@pytest.mark.parametrize("layout", [None, PARTITIONED_BY_VALUE])
def test_stored_contract_is_enforced_on_later_writes(table, frame, layout):
    build_table(
        table, frame(ROW_SCHEMA, (9, 9)), layout, Contract("id INT NOT NULL, value INT")
    )
    load_batch(truncate(table), frame(ROW_SCHEMA, (1, 1), (2, 2)), UPSERT_BY_ID)
    for invalid_write in [
        lambda: load_batch(table, frame(ROW_SCHEMA, (None, 1))),
        lambda: load_batch(table, frame(ROW_SCHEMA, (None, 1), (2, 3)), UPSERT_BY_ID),
        lambda: update_where(table, {"id": "NULL"}, "value = 2"),
    ]:
        with pytest.raises(ConstraintViolationError, match="id: 1"):
            invalid_write()
    with pytest.raises(SchemaMismatchError):
        update_where(table, {"extra": "1"})
    assert_rows(table, [(1, 1), (2, 2)])


def test_load_validates_existing_rows_against_new_contract(table, frame):
    build_table(table, frame("id INT", (1,)), contract=Contract("id INT"))
    strict = Contract("id INT, value INT NOT NULL")
    lenient = Contract(ROW_SCHEMA)
    with pytest.raises(ConstraintViolationError):
        load_batch(
            table,
            frame(ROW_SCHEMA, (2, 2)),
            LoadConfig(None, "append_new_columns", strict),
        )
    load_batch(
        table,
        frame(ROW_SCHEMA, (2, 2)),
        LoadConfig(None, "append_new_columns", lenient),
    )
    assert table.describe().contract == lenient
    assert_rows(table, [(1, None), (2, 2)])


def test_keys_are_persisted_and_contract_overrides_layout(table, frame):
    layout = Layout(primary_key="id", unique_key="id")
    contract = Contract(ROW_SCHEMA, ["id", "value"])
    build_table(table, frame(ROW_SCHEMA, (1, 1)), layout, contract)
    load_batch(table, frame(ROW_SCHEMA, (1, None)))
    assert_rows(
        find_key_violations(table.read(), table.describe().keys),
        [
            ("primary_key", 1, None, "null_key", 1),
            ("unique_key", 1, None, "duplicate", 2),
        ],
    )


def test_upsert_does_not_shuffle_sharded_table(spark, table, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build_table(
        table, spark.range(300).selectExpr("id", "0 AS value"), Layout(shard_key="id")
    )
    plans = capture_write_plans(monkeypatch)
    load_batch(
        table, spark.range(250, 350).selectExpr("id", "1 AS value"), UPSERT_BY_ID
    )
    plan_above_scan = plans[0][: plans[0].index("FileScan")]
    assert "Exchange" not in plan_above_scan and "Bucketed: true" in plans[0]
    assert_rows(table, [(id, int(id >= 250)) for id in range(350)])


@pytest.mark.parametrize("partitioning", [None, Partitioning("abs(value) % 2")])
def test_upsert_splits_skewed_shard(spark, table, settings, monkeypatch, partitioning):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxRecordsPerFile": "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    monkeypatch.setattr(shards, "MIN_CROWDED_BYTES", 0)
    skewed_df = spark.range(15_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "hash(id) AS value"
    )
    build_table(table, skewed_df, Layout(partitioning, shard_key="id", shards=8))
    plans = capture_write_plans(monkeypatch)
    batch_df = spark.range(1, 99).selectExpr("id", "1 AS value")
    load_batch(table, batch_df, UPSERT_BY_ID)
    assert re.findall(r"Bucketed: (\w+)", plans[0]) == ["true", "false"]
    assert "skew=true" in plans[0]
    assert_rows(table, skewed_df.filter("id NOT BETWEEN 1 AND 98").union(batch_df))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_audit_trail_records_load_row_counts(database, table, frame, layout):
    audit = AuditTrail(database["log"], "step INT")
    batches = [[(1, 1), (2, 1), (2, 2), (3, 3)], [(2, 4)], []]
    for step, rows in enumerate(batches):
        audit.load_batch(
            table,
            frame(ROW_SCHEMA, *rows),
            LoadConfig(DeleteByKey("id"), layout=layout),
            [step],
        )
    audit.load_batch(table, frame(ROW_SCHEMA, (1, 1)), LoadConfig(), [3])
    end_entries_df = audit.entries().filter("phase = 'end'")
    assert_rows(
        end_entries_df.select("step", "target_rows", "rows_deleted", "rows_inserted"),
        [(0, 4, 0, 4), (1, 3, 2, 1), (2, 3, 0, 0), (3, 4, 0, 1)],
    )


def test_load_rejects_lossy_cast(table, frame):
    build_table(table, frame(ROW_SCHEMA, (1, 1)))
    with pytest.raises(JOB_FAILURE, match="2.7 does not convert"):
        load_batch(table, frame("id INT, value DOUBLE", (2, 2.7)))
    assert_rows(
        load_batch(table, frame("id INT, value DOUBLE", (2, 2.0))), [(1, 1), (2, 2)]
    )


def test_old_batches_are_not_reloaded_when_last_loaded_batch_is_missing(table, frame):
    source_df = frame(ROW_SCHEMA, (1, 8), (1, 9), (1, 10), (2, 11))
    load_pending_batches(table, source_df.filter("value <= 10"), "value", UPSERT_BY_ID)
    load_pending_batches(table, source_df.filter("value != 10"), "value", UPSERT_BY_ID)
    assert_rows(table, [(1, 10), (2, 11)])


@pytest.mark.parametrize("store_as", ["table", "view"])
def test_stored_failures_exclude_internal_partition_column(
    database, table, frame, store_as
):
    build_table(table, frame(ROW_SCHEMA, (1, None)), PARTITIONED_BY_VALUE)
    history = run_snapshot(
        database["history"], table.read(), Snapshot("id", "value"), jan(1)
    )
    tests = [not_null(model, "value", store_as=store_as) for model in (table, history)]
    assert [row.failures for row in run_tests(tests, database).collect()] == [1, 1]
    for test in tests:
        failures_df = database.spark.table(str(database[test.full_name]))
        assert failures_df.columns == test.model.read().columns


def test_error_in_one_data_test_does_not_stop_others(
    database, table, frame, monkeypatch
):
    def failing_replace(*args):
        raise InvalidTargetError("made to fail")

    build_table(table, frame(ROW_SCHEMA, (1, None)))
    monkeypatch.setattr(Writer, "replace", failing_replace)
    tests = [not_null(table, "value", store_as="table"), not_null(table, "id")]
    assert [row.status for row in run_tests(tests, database).collect()] == [
        "error",
        "pass",
    ]


@pytest.mark.parametrize("inherited", [False, True])
def test_snapshot_preserves_sort_key_and_collation(spark, table, inherited):
    def make_source(status_expr):
        return spark.range(60).selectExpr(
            "id", "hash(id) AS day", f"{status_expr} AS status"
        )

    options = {"sort_key": "day", "collation": "UTF8_LCASE"}
    run_snapshot(
        table, make_source("'new'"), Snapshot("id", "status", **options), jan(1)
    )
    if inherited:
        build_table(table, table.read(), Layout(**options))
    run_snapshot(
        table,
        make_source("IF(id < 20, 'paid', 'NEW')"),
        Snapshot("id", "status"),
        jan(2),
    )
    assert_rows(table.read().groupBy("status").count(), [("new", 60), ("paid", 20)])
    assert table.read().filter("status = 'PAID'").count() == 20
    for file in list_data_files(table):
        days = pq.read_table(file.removeprefix("file://"))["day"].to_pylist()
        assert days == sorted(days)


def test_snapshot_rerun_at_same_timestamp_rejects_changes(table, frame):
    spec = Snapshot("id", "value")
    for _ in range(2):
        run_snapshot(table, frame(ROW_SCHEMA, (1, 1)), spec, jan(1))
    with pytest.raises(InvalidTargetError):
        run_snapshot(table, frame(ROW_SCHEMA, (1, 2)), spec, jan(1))
    assert_rows(table.read().select("id", "value", "valid_to"), [(1, 1, None)])


def test_apply_change_set_is_idempotent_and_preserves_closed_version_files(
    database, table, frame
):
    spec = Snapshot("id", "value")
    for day in (1, 2):
        run_snapshot(table, frame(ROW_SCHEMA, (1, day)), spec, jan(day))
    closed_version_files = list_data_files(table, [2])
    changes_df = find_changes(table.read(), frame(ROW_SCHEMA, (1, 3)), spec, jan(3))
    stored_changes_df = build_table(database["changes"], changes_df).read()
    for _ in range(2):
        apply_change_set(table, stored_changes_df, spec, jan(3))
    assert_rows(
        table.read().select("value", "valid_to"), [(1, jan(2)), (2, jan(3)), (3, None)]
    )
    assert closed_version_files and closed_version_files < list_data_files(table, [2])
