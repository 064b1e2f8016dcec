import pytest

from tablewright.errors import SchemaMismatchError
from tablewright.functions.casts import as_type
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.schemas import wider_type
from tablewright.warehouse import Layout, Partitioning
from tests.support import assert_rows, list_data_files

OLD = "id INT, gone STRING, size INT"
NEW = "added STRING, size BIGINT, id INT"


@pytest.mark.parametrize(
    ("policy", "schema", "rows"),
    [
        (
            "append_new_columns",
            "struct<id:int,gone:string,size:bigint,added:string>",
            [(1, "g", 1, None), (2, None, 2**40, "a")],
        ),
        (
            "sync_all_columns",
            "struct<id:int,size:bigint,added:string>",
            [(1, 1, None), (2, 2**40, "a")],
        ),
    ],
)
def test_target_schema_evolves_according_to_policy(table, frame, policy, schema, rows):
    config = LoadConfig(on_schema_change=policy, layout=Layout(Partitioning("id")))
    load_batch(table, frame(OLD, (1, "g", 1)), config)
    load_batch(table, frame(NEW, ("a", 2**40, 2)), config)
    assert table.read().schema.simpleString() == schema
    assert_rows(table, rows)


def test_adding_column_does_not_rewrite_data_files(table, frame):
    files_before = list_data_files(load_batch(table, frame("id INT", (1,))))
    load_batch(
        table,
        frame("n INT, id INT", (5, 2)),
        LoadConfig(on_schema_change="append_new_columns"),
    )
    assert files_before < list_data_files(table)
    assert_rows(table, [(1, None), (2, 5)])


def test_ignore_policy_drops_new_columns_and_rejects_missing_columns(frame):
    target_df = frame("id BIGINT, size INT", (1, 1))
    assert_rows(
        LoadConfig().result(target_df, frame(NEW, ("a", 2, 2))), [(1, 1), (2, 2)]
    )
    with pytest.raises(SchemaMismatchError, match="missing: size"):
        LoadConfig().result(target_df, frame("id BIGINT"))


def test_fail_policy_reports_all_differences_and_allows_reordered_columns(frame):
    config = LoadConfig(on_schema_change="fail")
    config.result(frame(OLD), frame("SIZE INT, gone STRING, id INT"))
    with pytest.raises(
        SchemaMismatchError, match="added: added; missing: gone; retyped: size"
    ):
        config.result(frame(OLD), frame(NEW))


@pytest.mark.parametrize(
    ("left", "right", "wider"),
    [
        ("int", "bigint", "bigint"),
        ("int", "string", "string"),
        ("decimal(4,2)", "int", "decimal(12,2)"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("date", "boolean", "string"),
    ],
)
def test_wider_type_returns_common_supertype(spark, left, right, wider):
    assert wider_type(as_type(left), as_type(right)).simpleString() == wider
    assert wider_type(as_type(right), as_type(left)).simpleString() == wider
