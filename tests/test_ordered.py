import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators import series
from tablewright.operators.ordered import (
    SortKey,
    concat_first_values,
    concat_values,
    add_row_numbers,
)
from tests.support import assert_rows, final_plan, jan


def nulls_first(value):
    return value is not None, value


def test_row_numbers_are_consecutive_across_partitions_with_ties(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 900, 1, 6).selectExpr(
        "IF(id % 3 > 0, 400, nullif(id, 0)) AS value"
    )
    expected = sorted(
        (row.value for row in df.collect()), key=nulls_first, reverse=True
    )
    assert_rows(add_row_numbers(df, [F.desc("value")]), enumerate(expected, start=1))
    assert add_row_numbers(df.limit(0), [F.desc("value")]).isEmpty()


@pytest.mark.parametrize(
    ("data_type", "positions"),
    [
        ("BIGINT", [-(2**63), -1, 0, 2**62, 2**62 + 1]),
        ("STRING", ["", "a", "a\x00", "abcdefg", "abcdefh", "é", "🌿"]),
        ("TIMESTAMP_NTZ", [datetime.min, jan(1), jan(2)]),
    ],
)
@pytest.mark.parametrize("hot_rows", [35, 1000])
def test_values_are_concatenated_in_sort_order(
    frame, settings, data_type, positions, hot_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 2, None]), rng.choice([None, *positions]), value)
        for value in ["", "x", "y,z", None] * 30
    ] + [(3, None, None), (4, None, ""), (4, positions[0], "")]
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key]
        values = sorted(
            (nulls_first(position), v) for _, position, v in group_rows if v is not None
        )
        expected.append(
            (key, "::".join(v for _, v in values) if values else None, len(group_rows))
        )
    df = frame(f"key INT, at {data_type}, value STRING", *rows)
    options = {"totals": {"n": F.count("*")}, "hot_group_rows": hot_rows}
    assert_rows(
        concat_values(df, "key", "value", ["at", "value"], "::", **options), expected
    )


def test_only_hot_groups_are_range_partitioned_even_with_common_prefixes(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr(
        "IF(id < 600, 0, id) AS key", "'/shop/item/' || id AS path"
    )
    range_count_agg = {"pieces": F.max(F.lit(1))}
    result_df = concat_values(
        df, "key", "path", "path", totals=range_count_agg, hot_group_rows=100
    )
    assert_rows(result_df.groupBy("pieces").count(), [(8, 1), (1, 300)])
    assert final_plan(concat_values(df, "key", "path", "path")).count("Exchange") == 1


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (SortKey("at", descending=True), "c,b,a,n"),
        (SortKey("at", descending=True, nulls_last=False), "n,c,b,a"),
        (
            [SortKey("abs(at)", nulls_last=True), SortKey("value", descending=True)],
            "b,c,a,n",
        ),
    ],
)
def test_concat_respects_sort_keys_and_treats_zero_limit_as_unlimited(
    frame, order, expected
):
    rows = [(1, -2, "a"), (1, 1, "b"), (1, 2, "c"), (1, None, "n")]
    df = frame("key INT, at INT, value STRING", *rows)
    assert_rows(
        concat_first_values(df, "key", "value", order, limit=0), [(1, expected)]
    )
    assert_rows(
        concat_first_values(df, "key", "value", order, limit=2), [(1, expected[:3])]
    )
    assert_rows(concat_values(df, [], "value", order), [(expected,)])


def test_concat_limit_counts_embedded_delimiters_and_applies_before_shuffle(frame):
    values_by_key = {
        1: ["a", None, "b", "c", "d"],
        2: ["a,b,c"],
        3: ["", ""],
        4: [None],
    }
    rows = [
        (key, i, value)
        for key, values in values_by_key.items()
        for i, value in enumerate(values)
    ]
    df = frame("key INT, at INT, value STRING", *rows)
    result_df = concat_first_values(df, "key", "value", "at", limit=2)
    assert_rows(result_df, [(1, "a,b"), (2, "a,b"), (3, ","), (4, None)])
    assert "row_number(), 3, Partial" in final_plan(result_df)


def test_long_series_is_generated_in_chunks(frame, monkeypatch):
    monkeypatch.setattr(series, "NUMBERS_PER_PIECE", 4)
    counts = [None, -1, 0, 1, 4, 5, 8, 23]
    result_df = series.expand_series(
        frame("count INT", *((count,) for count in counts)), "count", "n"
    )
    assert_rows(
        result_df, [(count, n + 1) for count in counts for n in range(count or 0)]
    )


def test_date_spine_end_is_exclusive(spark):
    months_df = series.date_spine(spark, "month", jan(31), "2020-04-30 12:00")
    month_ends = [
        jan(31),
        datetime(2020, 2, 29),
        datetime(2020, 3, 31),
        datetime(2020, 4, 30),
    ]
    assert_rows(months_df, enumerate(month_ends, start=1))
    assert_rows(
        series.date_spine(spark, "day", jan(1), jan(3)), [(1, jan(1)), (2, jan(2))]
    )
    assert series.date_spine(spark, "day", jan(3), jan(1)).isEmpty()
    assert series.date_spine(spark, "day", None, None).isEmpty()
