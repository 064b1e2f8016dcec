import pytest

from tablewright.errors import ConfigError, InvalidTargetError
from tablewright.operators.build import build_table, build_view
from tablewright.operators.maintenance import (
    delete_where,
    retype_columns,
    truncate,
    update_where,
)
from tablewright.warehouse import Layout, Partitioning
from tests.support import JOB_FAILURE, assert_rows, list_data_files

ROWS = [(1, 1, "7"), (1, None, "x"), (2, 5, None)]


@pytest.fixture
def stored(table, frame):
    df = frame("grp INT, n INT, text STRING", *ROWS)
    return build_table(table, df, Layout(Partitioning("grp")))


def test_delete_keeps_null_predicate_rows_and_skips_unaffected_partitions(stored):
    unaffected_files = list_data_files(stored, [2])
    assert_rows(delete_where(stored, ["grp = 1", "n > 0"]), ROWS[1:])
    assert unaffected_files < list_data_files(stored)
    assert_rows(delete_where(stored, "n > 100"), ROWS[1:])
    with pytest.raises(ConfigError):
        delete_where(stored, [])
    assert truncate(stored).read().isEmpty()


def test_update_uses_original_values_and_can_change_partition_or_add_columns(stored):
    update_where(stored, {"grp": "n", "N": "grp", "moved": "true"}, "n > 1")
    assert_rows(stored, [(1, 1, "7", None), (1, None, "x", None), (5, 2, None, True)])
    assert stored.read([5]).columns == ["grp", "n", "text", "moved"]
    assert stored.read([5]).count() == 1


def test_invalid_cast_aborts_change_even_with_ansi_mode_disabled(stored, settings):
    settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(JOB_FAILURE, match="x does not convert"):
        retype_columns(stored, {"text": "int"})
    with pytest.raises(JOB_FAILURE):
        update_where(stored, {"n": "text"})
    assert_rows(stored, ROWS)
    assert_rows(
        retype_columns(stored, {"n": "string"}),
        [(1, "1", "7"), ROWS[1], (2, "5", None)],
    )


def test_delete_rejects_views_and_missing_tables(table):
    with pytest.raises(InvalidTargetError, match="missing"):
        delete_where(table, "true")
    with pytest.raises(InvalidTargetError, match="view"):
        delete_where(build_view(table, "SELECT 1 AS id"), "true")
