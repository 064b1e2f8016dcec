import pytest
from pyspark.sql import functions as F

from tablewright.errors import (
    ConfigError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from tablewright.operators.audit import AuditTrail
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import (
    LoadConfig,
    load_batch,
    load_pending_batches,
    load_with_summary,
    run_incremental,
)
from tablewright.quality.contracts import Contract
from tablewright.sources.deliveries import iter_batches
from tablewright.warehouse import Layout, Partitioning
from tests.support import (
    JOB_FAILURE,
    SimulatedCrash,
    assert_rows,
    with_failing_column,
    list_data_files,
    jan,
    list_relation_names,
)

ROW_SCHEMA = "id INT, value INT"
UPSERT_BY_ID = LoadConfig(DeleteByKey("id"))


def test_upsert_never_matches_null_keys_and_keeps_incoming_duplicates(frame):
    existing_df = frame(ROW_SCHEMA, (1, 0), (1, 0), (2, 0), (None, 0))
    incoming_df = frame("VALUE INT, id INT", (5, 1), (6, 1), (7, None))
    assert_rows(
        UPSERT_BY_ID.result(existing_df, incoming_df),
        [(1, 5), (1, 6), (2, 0), (None, 0), (None, 7)],
    )


def test_composite_key_requires_all_columns_to_match(frame):
    schema = "a INT, b INT, load INT"
    existing_df = frame(schema, (1, 1, 1), (1, 2, 1), (1, None, 1))
    result_df = LoadConfig(DeleteByKey(["a", "b"])).result(
        existing_df, frame(schema, (1, 1, 2), (1, None, 2))
    )
    assert_rows(result_df, [(1, 1, 2), (1, 2, 1), (1, None, 1), (1, None, 2)])


def test_predicates_restrict_deletes_but_not_inserts(frame):
    existing_df = frame(ROW_SCHEMA, (1, 1), (2, -1), (3, None))
    incoming_df = frame(ROW_SCHEMA, (1, -5), (2, 5), (3, 5))
    result_df = LoadConfig(DeleteByKey("id", ["value > 0", F.col("id") < 9])).result(
        existing_df, incoming_df
    )
    assert_rows(result_df, [(1, -5), (2, -1), (2, 5), (3, None), (3, 5)])


@pytest.mark.parametrize(
    "sees",
    [{"incoming_columns": "value"}, {"incoming_summary": {"value": "max(value)"}}],
)
def test_predicates_can_reference_incoming_rows(frame, sees):
    existing_df = frame(ROW_SCHEMA, (1, 5), (2, 5), (3, 5))
    incoming_df = frame(ROW_SCHEMA, (1, 4), (1, 5), (2, 4), (3, None))
    retained_df = DeleteByKey("id", "incoming.value >= value", **sees).kept(
        existing_df, incoming_df
    )
    assert_rows(retained_df, [(2, 5), (3, 5)])


def test_append_only_adds_files(table, frame):
    files_before = list_data_files(load_batch(table, frame(ROW_SCHEMA, (1, 1))))
    load_batch(table, frame("value INT, id INT", (2, 1)))
    assert files_before < list_data_files(table)
    assert_rows(table, [(1, 1), (1, 2)])


def test_load_pending_batches_resumes_after_last_loaded_batch(table, frame):
    df = frame(ROW_SCHEMA, (None, 9), (None, 10), (None, 11))
    load_pending_batches(table, df.filter("value < 11"), "value", UPSERT_BY_ID)
    assert_rows(load_pending_batches(table, df, "value", UPSERT_BY_ID), df)


def test_load_into_orc_table_preserves_existing_rows(table, frame):
    frame(ROW_SCHEMA, (1, 1)).write.format("orc").partitionBy("value").saveAsTable(
        str(table)
    )
    assert_rows(load_batch(table, frame(ROW_SCHEMA, (2, 2))), [(1, 1), (2, 2)])


def test_upsert_rewrites_only_partitions_with_deleted_rows(table, frame):
    config = LoadConfig(DeleteByKey("id"), layout=Layout(Partitioning("value")))
    load_batch(
        table, frame(ROW_SCHEMA, (1, 1), (2, 2), (3, 2), (4, 3), (5, None)), config
    )
    unaffected_files = list_data_files(table, [3])
    load_batch(table, frame(ROW_SCHEMA, (1, 3), (2, 4), (5, None)), config)
    assert_rows(table, [(1, 3), (2, 4), (3, 2), (4, 3), (5, None)])
    assert unaffected_files < list_data_files(table, [3])


def test_rejected_and_failed_loads_leave_table_unchanged(table, frame):
    contract_config = LoadConfig(
        DeleteByKey("id"), contract=Contract("id INT NOT NULL, value INT")
    )
    load_batch(table, frame(ROW_SCHEMA, (1, 1)), contract_config)
    with pytest.raises(ConfigError, match="order_id"):
        load_batch(
            table,
            frame(ROW_SCHEMA, (1, 2)),
            LoadConfig(DeleteByKey(["id", "order_id"])),
        )
    with pytest.raises(ConstraintViolationError, match="id: 2"):
        load_batch(
            table, frame(ROW_SCHEMA, (1, 2), (None, 2), (None, None)), contract_config
        )
    with pytest.raises(SchemaMismatchError, match="retyped: value"):
        load_batch(table, frame("id INT, value BIGINT", (1, 2)), contract_config)
    with pytest.raises(JOB_FAILURE):
        load_batch(table, with_failing_column(frame(ROW_SCHEMA, (1, 2))), UPSERT_BY_ID)
    assert_rows(table, [(1, 1)])


def test_model_receives_existing_rows_except_on_first_run_and_full_refresh(
    table, frame
):
    def model(existing_df):
        return (
            frame(ROW_SCHEMA, (1, 0))
            if existing_df is None
            else existing_df.selectExpr("id + 1 AS id", "value")
        )

    run_incremental(table, model)
    assert_rows(run_incremental(table, model), [(1, 0), (2, 0)])
    with pytest.raises(JOB_FAILURE):
        run_incremental(
            table, lambda df: with_failing_column(model(df)), full_refresh=True
        )
    assert_rows(table, [(1, 0), (2, 0)])
    assert_rows(
        run_incremental(table, lambda df: model(df).select("id"), full_refresh=True),
        [(1,)],
    )


def test_summary_reflects_group_changes_after_crash_recovery(database, table, frame):
    summary = database["summary"]
    aggregated_groups = []

    def count_rows(df):
        aggregated_groups.append({row.value for row in df.collect()})
        return df.groupBy("value").count()

    def simulate_crash(df):
        raise SimulatedCrash

    initial_df = frame(ROW_SCHEMA, (1, 10), (2, 20), (3, 30), (4, None))
    update_df = frame(ROW_SCHEMA, (1, 20))
    load_with_summary(table, initial_df, UPSERT_BY_ID, summary, "value", count_rows)
    with pytest.raises(SimulatedCrash):
        load_with_summary(
            table, update_df, UPSERT_BY_ID, summary, "value", simulate_crash
        )
    load_with_summary(table, update_df, UPSERT_BY_ID, summary, "value", count_rows)
    assert_rows(summary, [(20, 2), (30, 1)])
    assert aggregated_groups == [{10, 20, 30}, {20}]
    assert list_relation_names(database) == ["summary", "target"]


def test_failed_load_has_no_audit_end_entry(database, table, frame):
    audit = AuditTrail(
        database["audit"], "step INT", "2020-01-01T02:00:00+02:00", run_id="r"
    )
    load_batch(table, frame(ROW_SCHEMA, (1, 1), (1, 1), (2, 1)))
    audit.load_batch(table, frame(ROW_SCHEMA, (1, 2)), UPSERT_BY_ID, [1])
    with pytest.raises(JOB_FAILURE):
        audit.load_batch(
            table, with_failing_column(frame(ROW_SCHEMA, (1, 3))), UPSERT_BY_ID, [2]
        )
    assert_rows(
        audit.entries().drop("logged_at", "table_name"),
        [
            ("r", jan(1), "start", 3, None, None, 1),
            ("r", jan(1), "end", 2, 2, 1, 1),
            ("r", jan(1), "start", 2, None, None, 2),
        ],
    )


def test_iter_batches_rejects_null_batch_ids(frame):
    assert [
        batch_id
        for batch_id, _ in iter_batches(frame(ROW_SCHEMA, (1, 10), (2, 9)), "value")
    ] == [9, 10]
    with pytest.raises(ConfigError):
        iter_batches(frame(ROW_SCHEMA, (1, None)), "value")
