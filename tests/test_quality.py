from datetime import timedelta

import pytest

from tablewright.errors import (
    ConfigError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from tablewright.operators.build import build_table, build_view
from tablewright.operators.maintenance import update_where
from tablewright.periods import utc_now
from tablewright.plans import Inputs
from tablewright.quality import data_tests
from tablewright.quality.constraints import (
    CheckConstraint,
    ForeignKey,
    count_violations,
)
from tablewright.quality.contracts import Contract
from tablewright.quality.conversions import Conversion, store_converted
from tablewright.quality.data_tests import DataTest, run_tests
from tablewright.quality.diff import diff_tables
from tablewright.quality.freshness import FreshnessRule, check_freshness
from tablewright.quality.profile import estimate_distinct, profile_catalog
from tests.support import assert_rows, jan

ROW = "id INT, kind STRING"


def test_data_tests_report_and_store_failures(database, table, frame):
    build_table(
        table, frame(ROW, (1, "it's"), (1, "B"), (3, "B"), (3, None), (None, "${x}"))
    )
    parent = build_table(database["parent"], frame("id INT", (1,), (1,), (None,)))
    tests = [
        data_tests.unique(table, "id", store_as="table"),
        data_tests.not_null(table, "id", store_as="view", tolerated=1),
        data_tests.unique(table, "kind", where="id = 1 OR id IS NULL"),
        data_tests.accepted_values(table, "kind", ["it's", "b", "${x}"]),
        data_tests.relationships(table, "id", parent, "id"),
        data_tests.not_null(table, "nothing"),
        data_tests.expect_no_rows(table, "small_ids", "id > 2"),
        DataTest(
            "no_negatives",
            table,
            f"SELECT * FROM {table} WHERE id < 0",
            store_as="table",
        ),
    ]
    assert_rows(
        run_tests(tests, database).drop("model_name"),
        [
            ("id", "unique", 2, "fail"),
            ("id", "not_null", 1, "warn"),
            ("kind", "unique", 0, "pass"),
            ("kind", "accepted_values", 1, "fail"),
            ("id", "relationships", 2, "fail"),
            ("nothing", "not_null", None, "error"),
            (None, "small_ids", 2, "fail"),
            (None, "no_negatives", 0, "pass"),
        ],
    )
    assert_rows(database["unique_target_id"], [(1, 2), (3, 2)])
    assert_rows(database["not_null_target_id"], [(None, "${x}")])
    assert_rows(database["no_negatives_target"], [])

    build_table(table, frame(ROW, (1, "b")))
    assert_rows(database["not_null_target_id"], [])
    run_tests(tests[:1], database)
    assert_rows(database["unique_target_id"], [])
    with pytest.raises(ConfigError):
        run_tests(tests)


def test_contract_orders_columns_stores_comments_and_rejects_violations(
    database, table, frame
):
    contract = Contract("`from` INT NOT NULL COMMENT 'Where it began', kind VARCHAR(9)")
    build_table(table, frame("KIND STRING, `from` INT", (None, 1)), contract=contract)
    with pytest.raises(ConstraintViolationError, match="from: 1"):
        build_table(
            table, frame("`from` INT, kind STRING", (None, "a")), contract=contract
        )
    with pytest.raises(SchemaMismatchError) as exc_info:
        build_view(table, "SELECT 'x' AS `from`, 'a' AS sort", contract=contract)
    assert exc_info.value.columns == ["from", "kind", "sort"]
    update_where(table, {"from": "2"})
    empty_view = build_view(database["empty"], "SELECT 1 AS N WHERE false")
    assert_rows(
        profile_catalog([database["TARGET"], empty_view]),
        [
            (
                database.name,
                "target",
                "table",
                "from",
                1,
                "int",
                "Where it began",
                1,
                0,
            ),
            (database.name, "target", "table", "kind", 2, "string", None, 1, 1),
            (database.name, "empty", "view", "n", 1, "int", None, 0, 0),
        ],
    )


def test_nulls_do_not_violate_constraints(frame):
    df = frame(ROW, (1, "a"), (1, "b"), (-1, None), (None, None))
    parents = Inputs.of(
        {"known": frame("n INT, s STRING", (1, "a"), (1, "a"), (None, "b"))}
    )
    constraints = [
        CheckConstraint("positive", "id > 0"),
        ForeignKey("known", ["id", "kind"], parent="known", parent_columns=["n", "s"]),
    ]
    assert_rows(
        count_violations(df, constraints, parents),
        [("positive", 4, 1), ("known", 4, 1)],
    )


def test_diff_counts_duplicates_and_matches_columns_by_name(frame):
    actual = frame(ROW, (1, "a"), (1, "a"), (None, None), (2, "b"))
    expected = frame("KIND STRING, ID BIGINT", ("a", 1), (None, None), ("B", 2))
    assert_rows(
        diff_tables(actual, expected),
        [(1, "a", "actual", 1), (2, "b", "actual", 1), (2, "B", "expected", 1)],
    )
    with pytest.raises(SchemaMismatchError):
        diff_tables(actual, expected.drop("kind"))


def test_freshness_compares_unrounded_age(table, frame):
    epsilon = timedelta(microseconds=1)
    cutoff = jan(2, 2)
    loaded_at = {
        "edge": cutoff,
        "over": cutoff - epsilon,
        "old": jan(1),
        "ahead": jan(3),
        "no": None,
    }
    inputs = Inputs.of(
        {name: frame("at TIMESTAMP_NTZ", (ts,)) for name, ts in loaded_at.items()}
    )
    thresholds = timedelta(hours=10), timedelta(days=1)
    report = check_freshness(
        inputs, [FreshnessRule(n, "at", *thresholds) for n in loaded_at], jan(2, 12)
    )
    assert_rows(
        report.drop("max_loaded_at"),
        [
            ("edge", 36_000, "pass"),
            ("over", 36_000, "warn"),
            ("old", 129_600, "error"),
            ("ahead", -43_200, "pass"),
            ("no", None, "error"),
        ],
    )
    table_inputs = Inputs.of({"table": build_table(table, frame(ROW, (1, "a")))})
    file_freshness = check_freshness(
        table_inputs, [FreshnessRule("table", None, *thresholds)], utc_now()
    ).first()
    assert 0 <= file_freshness.age_seconds < 600


def test_only_fully_convertible_columns_are_stored(table, frame):
    df = frame("id INT, n BIGINT, doc STRING", (1, 32_768, "{}"), (2, None, None))
    conversions = [
        Conversion("n", "smallint"),
        Conversion("n", "int", stored_as="m"),
        Conversion("doc", "json"),
    ]
    assert_rows(
        store_converted(table, df, conversions, keep="id"),
        [
            ("n", "smallint", 1, 1, False),
            ("n", "int", 1, 0, True),
            ("doc", "json", 1, 0, True),
        ],
    )
    assert table.read().dtypes == [("id", "int"), ("m", "int"), ("doc", "string")]


def test_estimate_distinct_handles_high_cardinality_and_all_null_columns(spark):
    df = spark.range(300_000).selectExpr(
        "id", "id % 2 = 0 AS flag", "NULL::INT AS nothing"
    )
    id_stats, flag_stats, null_stats = estimate_distinct(df).collect()
    assert id_stats.distinct_estimate == pytest.approx(300_000, rel=0.03)
    assert (
        flag_stats.distinct_estimate,
        null_stats.distinct_estimate,
        null_stats.value_count,
    ) == (2, 0, 0)
