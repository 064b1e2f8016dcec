"""Compare history queries with brute-force results on overlapping, tied and inverted intervals."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tablewright.history import (
    HistoryColumns,
    as_of,
    audit_versions,
    count_by_day,
    join_as_of,
)
from tests.support import assert_rows, final_plan, jan

OPEN_END_TIMESTAMP = datetime(2099, 12, 31)
COLUMNS = HistoryColumns(open_end=OPEN_END_TIMESTAMP)
HISTORY_SCHEMA = "id INT, tier STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def versions():
    """Generate versions skewed to key 0. Keys -1 and -2 have day and second granularity."""
    rng = random.Random(2)
    timestamps = [
        jan(1) + ONE_MICROSECOND * rng.randrange(20 * 86_400 * 10**6)
        for _ in range(150)
    ]
    timestamps += [jan(day) for day in range(1, 21)]
    rows = []
    for i in range(600):
        start = rng.choice(timestamps)
        early_end = start + ONE_MICROSECOND * rng.choice([0, 1, 17, 4096, 10**9])
        end = rng.choice(
            [
                None,
                OPEN_END_TIMESTAMP,
                early_end,
                early_end,
                early_end,
                rng.choice(timestamps),
            ]
        )
        key = rng.randrange(1, 150) if i % 3 else 0
        rows.append((key, rng.choice(["a", "b", None]), start, end))
    for key, unit in [(-1, timedelta(days=1)), (-2, timedelta(seconds=1))]:
        for start in (
            datetime(1969, 12, 31) + unit * rng.randrange(300) for _ in range(70)
        ):
            rows.append(
                (key, rng.choice("ab"), start, start + unit * rng.randrange(1, 40))
            )
    return rows + rows[:20]


def get_effective_valid_to(version):
    return datetime.max if version[3] in (None, OPEN_END_TIMESTAMP) else version[3]


@pytest.mark.parametrize("max_listed", [0, 64, 10_000])
def test_join_as_of_selects_latest_valid_version(
    frame, versions, monkeypatch, max_listed
):
    monkeypatch.setattr(as_of, "MAX_LISTED_VERSIONS", max_listed)
    events = [
        (key, boundary + ONE_MICROSECOND * offset)
        for key, _, start, end in versions
        for boundary in (start, end or datetime(1, 1, 2))
        for offset in (-1, 0, 1)
    ] + [(None, jan(5)), (0, None), (999, jan(5)), (0, datetime(9999, 1, 1))]

    def lookup_as_of(key, event_time):
        valid_versions = [
            v
            for v in versions
            if v[0] == key
            and event_time
            and v[2] <= event_time < get_effective_valid_to(v)
        ]
        latest = max(
            valid_versions, key=lambda v: (v[2], v[1] or ""), default=[None] * 3
        )
        return latest[1], latest[2]

    joined_df = join_as_of(
        frame("user INT, at TIMESTAMP_NTZ", *events),
        frame(HISTORY_SCHEMA, *versions),
        on="user",
        at="at",
        key="id",
        take=["tier", "valid_from"],
        columns=COLUMNS,
    )
    assert_rows(joined_df, [(*event, *lookup_as_of(*event)) for event in events])
    assert "NestedLoop" not in final_plan(joined_df)


def test_count_by_day_counts_distinct_keys(frame, versions):
    keys_by_day_and_tier = defaultdict(set)
    for version in versions:
        for day in range(3, 16):
            if version[2] <= jan(day) < get_effective_valid_to(version):
                keys_by_day_and_tier[jan(day).date(), version[1]].add(version[0])
    counts_df = count_by_day(
        frame(HISTORY_SCHEMA, *versions), "id", "tier", jan(3), jan(15), COLUMNS
    )
    assert_rows(
        counts_df, [(*group, len(keys)) for group, keys in keys_by_day_and_tier.items()]
    )


def test_audit_compares_consecutive_versions(frame, versions):
    expected = []
    for key in {version[0] for version in versions}:
        intervals = sorted(
            (v[2], get_effective_valid_to(v)) for v in versions if v[0] == key
        )
        open_count = sum(end == datetime.max for _, end in intervals)
        violation_counts = (
            sum(end < start for start, end in intervals),
            sum(previous[1] > current[0] for previous, current in pairwise(intervals)),
            sum(previous[1] < current[0] for previous, current in pairwise(intervals)),
        )
        if open_count > 1 or any(violation_counts):
            expected.append((key, len(intervals), open_count, *violation_counts))
    assert_rows(
        audit_versions(frame(HISTORY_SCHEMA, *versions), "id", COLUMNS), expected
    )
    assert audit_versions(frame(HISTORY_SCHEMA), "id", COLUMNS).isEmpty()
