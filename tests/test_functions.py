"""Compare column functions with plain Python in a session time zone with daylight saving time."""

import calendar
import hashlib
import itertools
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright import functions
from tablewright.errors import ConfigError
from tablewright.periods import utc_now
from tests.support import assert_rows

TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(2019, 2, 28, 12),
    datetime(2020, 1, 31, 23),
    datetime(2020, 2, 1, 1),
    datetime(2020, 2, 29, 12, 0, 0, 1),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 3, 31, 23),
    datetime(2020, 11, 1, 1, 30),
    datetime.max,
]
UNIT_DURATIONS = {
    unit: timedelta(**{f"{unit}s": 1})
    for unit in ("second", "minute", "hour", "day", "week")
}
MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


@pytest.fixture(autouse=True)
def zone_with_daylight_saving(settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})


def added(unit, amount, timestamp):
    try:
        if unit in UNIT_DURATIONS:
            return timestamp + amount * UNIT_DURATIONS[unit]
        year, month = divmod(
            timestamp.year * 12 + timestamp.month - 1 + amount * MONTHS_PER_UNIT[unit],
            12,
        )
        last_day = calendar.monthrange(year, month + 1)[1]
        return timestamp.replace(year, month + 1, min(timestamp.day, last_day))
    except (OverflowError, ValueError, KeyError):
        return None


def count_elapsed_units(unit, start, end):
    if end < start:
        return -count_elapsed_units(unit, end, start)
    if unit in UNIT_DURATIONS:
        return (end - start) // UNIT_DURATIONS[unit]
    months = (end.year - start.year) * 12 + end.month - start.month
    return (
        months - ((end.day, end.time()) < (start.day, start.time()))
    ) // MONTHS_PER_UNIT[unit]


def test_date_add(frame):
    amounts = [0, 1, -1, 13, 9998, 87_000_000, 2**63 - 1, -(2**63)]
    cases = list(
        itertools.product(
            [*UNIT_DURATIONS, *MONTHS_PER_UNIT, "Day"], amounts, TIMESTAMPS
        )
    )
    df = frame("unit STRING, n BIGINT, at TIMESTAMP_NTZ", *cases)
    result_df = df.withColumn("moved", functions.date_add(F.col("unit"), "n", "at"))
    assert_rows(result_df, [(*case, added(*case)) for case in cases])
    with pytest.raises(ConfigError):
        functions.date_add("fortnight", 1, "at")


def test_date_diff(frame):
    units = [*UNIT_DURATIONS, *MONTHS_PER_UNIT]
    cases = list(itertools.product(TIMESTAMPS, TIMESTAMPS))
    df = frame("a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", *cases)
    assert_rows(
        df.select("*", *(functions.date_diff(unit, "a", "b") for unit in units)),
        [
            (*case, *(count_elapsed_units(unit, *case) for unit in units))
            for case in cases
        ],
    )


def test_period_bounds(frame):
    df = frame("at TIMESTAMP_NTZ", (datetime(2020, 3, 8, 2, 30, 5, 7),))
    units = ["second", "hour", "day", "week", "quarter"]
    assert df.select(
        [functions.period_start(unit, "at") for unit in units]
    ).first() == (
        datetime(2020, 3, 8, 2, 30, 5),
        datetime(2020, 3, 8, 2),
        datetime(2020, 3, 8),
        datetime(2020, 3, 2),
        datetime(2020, 1, 1),
    )
    leap_year_df = frame("at DATE", (date(2020, 2, 1),))
    last_days = leap_year_df.select(
        [functions.period_last_day(unit, "at") for unit in MONTHS_PER_UNIT]
    ).first()
    assert last_days == (date(2020, 2, 29), date(2020, 3, 31), date(2020, 12, 31))


def test_current_time_is_utc(spark):
    timestamp = spark.range(1).select(functions.current_utc()).first()[0]
    assert abs(timestamp - utc_now()) < UNIT_DURATIONS["hour"]


def test_split_part(frame):
    texts = ["", "a", "a,,b,", "a:::b::", "a.b", "é·🌿·", "a\\Eb", None]
    cases = list(itertools.product(texts, [",", "::", ".", "·", "\\E", "", None]))

    def get_expected_parts(text, delimiter):
        if text is None or delimiter is None:
            return [None] * 4
        return ((text.split(delimiter) if delimiter else [text]) + [None] * 4)[:4]

    parts = [
        functions.split_part("text", F.col("cut"), position)
        for position in (1, 2, 3, 4)
    ]
    df = frame("text STRING, cut STRING", *cases).select("*", *parts)
    assert_rows(df, [(*case, *get_expected_parts(*case)) for case in cases])
    with pytest.raises(ConfigError):
        functions.split_part("text", ",", 0)


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        ("int", {" +007 ": 7}, ["1.5", "３", "\t1", "1\n", ""]),
        ("int", {"-2147483648": -(2**31)}, ["2147483648"]),
        (
            "decimal(4,2)",
            {"-0.005": Decimal("-0.01"), "7": Decimal(7)},
            ["99.995", ".5", "1e1"],
        ),
        ("double", {"1.5e3": 1500.0}, ["NaN", "1d"]),
        ("boolean", {"TRUE": True, "0": False}, ["yes", "t", "2"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2020", "0000-01-01", "today"],
        ),
        (
            "timestamp_ntz",
            {"2020-03-08T02:30:00": TIMESTAMPS[5]},
            ["2020-03-08 25:00:00"],
        ),
        ("varchar(1)", {" long ": " long "}, []),
    ],
)
def test_safe_cast(frame, data_type, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, None])
    df = frame("text STRING", *((text,) for text in expected))
    assert_rows(
        df.select("text", functions.safe_cast("text", data_type)), expected.items()
    )


def test_is_json(frame):
    # The malformed documents are synthetic test data.
    valid = ['{"a": [1, null]}', " null\n", "-0", "1e999", '"x"', "[]"]
    invalid = ["", " ", "{'a': 1}", "[1,]", '{"a":', "01", "NaN", '"\t"']
    invalid += ["{} x", "1 2", "1, 2", "1] ["]
    nested_json = '[{"a":' * 1500 + "0" + "}]" * 1500
    valid += [nested_json, "1" * 1001, json.dumps({"n" * 50_001: 1})]
    invalid += [
        nested_json[:-1],
        nested_json + "]",
        nested_json[:-2] + "]}",
        "0" + "1" * 1001,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    df = frame("text STRING", *((text,) for text in expected))
    assert_rows(df.select("text", functions.is_json("text")), expected.items())


def test_is_json_matches_stdlib_parser(frame):
    rng = random.Random(5)
    tokens = [*'[]{},:" \n-.e0\\/', "1", '"a"', "true", "null", "\\u00e9", "\f"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(20_000)}

    def is_valid_json(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    df = frame("text STRING", *((text,) for text in texts))
    assert_rows(
        df.select("text", functions.is_json("text")),
        [(t, is_valid_json(t)) for t in texts],
    )
    oversized_prefix = f"[{'1' * 1001}, "
    is_json_col = functions.is_json(
        F.concat(F.lit(oversized_prefix), "text", F.lit("]"))
    )
    assert_rows(
        df.select("text", is_json_col),
        [(t, is_valid_json(f"{oversized_prefix}{t}]")) for t in texts],
    )


def test_hash_functions_and_bool_to_text(frame):
    row = frame("n INT, nothing STRING", (5, None)).select(
        functions.hash_value("n"),
        functions.hash_value("nothing"),
        functions.hash_fields("nothing", "n", "nothing"),
        functions.bool_to_text("n"),
        functions.bool_to_text("nothing"),
    )
    hashes = [hashlib.md5(text).hexdigest() for text in (b"5", b"|5|")]
    assert row.first() == (hashes[0], None, hashes[1], "true", None)


def test_type_families(spark):
    types = ["tinyint", "bigint", "float", "decimal(18,4)", "varchar(3)", "array<int>"]
    families = ["integer", "integer", "float", "decimal", "text", "other"]
    assert list(map(functions.type_family, types)) == families
