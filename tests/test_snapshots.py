import hashlib
import random
from datetime import datetime

import pytest

from tablewright.errors import ConfigError, ConstraintViolationError, InvalidTargetError
from tablewright.history import (
    ALL_COLUMNS,
    HistoryColumns,
    OnDelete,
    Snapshot,
    apply_changes,
    find_changes,
    first_versions,
    next_history,
    recorded_changes,
    replay_extracts,
    run_snapshot,
)
from tablewright.operators.build import build_table, build_view
from tablewright.warehouse import Index
from tests.support import (
    JOB_FAILURE,
    assert_rows,
    with_failing_column,
    list_data_files,
    jan,
    list_relation_names,
)

SOURCE_SCHEMA = "id INT, status STRING, note INT, edited TIMESTAMP_NTZ"
STATUS_SCHEMA = "id INT, status STRING"
STATUS_SNAPSHOT = Snapshot("id", track="status", on_delete=OnDelete.CLOSE)


def md5(*parts):
    return hashlib.md5(
        "|".join("" if p is None else str(p) for p in parts).encode()
    ).hexdigest()


def random_extracts():
    """Generate four extracts, each a random subset of ids with random values and update times."""
    rng = random.Random(1)
    update_times = [None, *(jan(day, 12) for day in range(1, 30, 4))]
    return {
        jan(day): [
            (
                key,
                rng.choice(["a", "A", None]),
                rng.randrange(3),
                rng.choice(update_times),
            )
            for key in range(200)
            if rng.random() < 0.7
        ]
        for day in (5, 10, 15, 20)
    }


def compute_expected_history(extracts, spec):
    """Compute the expected SCD Type 2 history of the extracts, key by key, in plain Python."""
    versions, current = [], {}

    def close_version(key, valid_to):
        if key in current:
            current.pop(key)["to"] = valid_to

    def open_version(row, valid_from, hash_key, deleted=False):
        close_version(row[0], valid_from)
        current[row[0]] = {
            "row": row,
            "id": md5(hash_key, valid_from),
            "from": valid_from,
            "to": None,
        }
        current[row[0]]["deleted"] = deleted
        versions.append(current[row[0]])

    for now, rows in extracts.items():
        for row in rows:
            previous = current.get(row[0])
            updated_at = now if spec.track else row[3]
            if previous is None:
                open_version(row, updated_at, row[0])
            elif previous["deleted"]:
                open_version(
                    row, max(updated_at or previous["from"], previous["from"]), row[0]
                )
            elif spec.track and previous["row"][1] != row[1]:
                open_version(row, updated_at, row[0])
            elif (
                not spec.track
                and updated_at
                and previous["from"]
                and updated_at > previous["from"]
            ):
                open_version(row, updated_at, row[0])
        for key in current.keys() - {row[0] for row in rows}:
            if spec.on_delete is OnDelete.CLOSE:
                close_version(key, now)
            elif spec.keeps_tombstones and not current[key]["deleted"]:
                open_version(current[key]["row"], now, current[key]["id"], deleted=True)
    num_columns = 4 + len(spec.bookkeeping_names)
    rows = [
        (*v["row"], v["id"], v["from"], v["from"], v["to"], v["deleted"])
        for v in versions
    ]
    return [row[:num_columns] for row in rows]


@pytest.mark.parametrize("on_delete", OnDelete)
@pytest.mark.parametrize(
    "strategy", [{"track": "status"}, {"updated_at": "edited"}], ids=str
)
def test_snapshot_transitions_match_reference_implementation(
    spark, frame, strategy, on_delete
):
    spec = Snapshot("id", on_delete=on_delete, **strategy)
    extracts = random_extracts()
    expected = compute_expected_history(extracts, spec)
    now, last_rows = extracts.popitem()
    source = frame(SOURCE_SCHEMA, *last_rows)
    schema = first_versions(source, spec, now).schema.toNullable().toDDL()
    history = frame(schema, *compute_expected_history(extracts, spec))

    assert_rows(
        first_versions(source, spec, now),
        compute_expected_history({now: last_rows}, spec),
    )
    assert_rows(next_history(history, source, spec, now), expected)
    assert_rows(next_history(history, source, spec, now, one_open=False), expected)
    assert_rows(
        apply_changes(history, find_changes(history, source, spec, now), spec), expected
    )
    assert find_changes(frame(schema, *expected), source, spec, now).isEmpty()


def test_replaying_extracts_and_changes_matches_sequential_runs(frame):
    extracts = random_extracts()
    archive = [(*row, now) for now, rows in extracts.items() for row in rows]
    history = replay_extracts(
        frame(f"{SOURCE_SCHEMA}, at TIMESTAMP_NTZ", *archive), STATUS_SNAPSHOT, "at"
    )
    assert_rows(history, compute_expected_history(extracts, STATUS_SNAPSHOT))
    changes = recorded_changes(history, STATUS_SNAPSHOT)
    assert_rows(apply_changes(history.limit(0), changes, STATUS_SNAPSHOT), history)


def test_scd_id_hashes_key_expressions_and_fractional_seconds(frame):
    source = frame(SOURCE_SCHEMA, (1, "é", 2, datetime(2020, 1, 1, 0, 0, 0, 120_000)))
    spec = Snapshot(["concat(id, '-', status)", "note"], updated_at="edited")
    assert first_versions(source, spec, None).first().scd_id == md5(
        "1-é|2|2020-01-01 00:00:00.12"
    )


def test_snapshot_is_idempotent_and_does_not_rewrite_closed_versions(table, frame):
    spec = Snapshot("id", track="status", indexes=[Index("status", kind="hash")])
    run_snapshot(table, frame(STATUS_SCHEMA, (1, "a")), spec, jan(1))
    run_snapshot(table, frame(STATUS_SCHEMA, (1, "b")), spec, jan(2))
    closed_files = list_data_files(table, [2])
    with pytest.raises(JOB_FAILURE):
        run_snapshot(
            table, with_failing_column(frame(STATUS_SCHEMA, (1, "c"))), spec, jan(3)
        )
    for _ in range(2):
        run_snapshot(table, frame(STATUS_SCHEMA, (1, "c")), spec, jan(3))
    with pytest.raises(InvalidTargetError, match="after"):
        run_snapshot(table, frame(STATUS_SCHEMA, (1, "d")), spec, jan(2))
    assert closed_files and closed_files < list_data_files(table, [2])
    assert_rows(
        table.read().select("status", "valid_from", "valid_to"),
        [("a", jan(1), jan(2)), ("b", jan(2), jan(3)), ("c", jan(3), None)],
    )


def test_sharded_history_stores_open_versions_in_one_file_per_shard(table, frame):
    spec = Snapshot(
        "id", track="status", on_delete=OnDelete.TOMBSTONE, check_key=False, shards=3
    )
    extracts = random_extracts()
    for now, rows in extracts.items():
        run_snapshot(table, frame(SOURCE_SCHEMA, *rows), spec, now)
    assert_rows(table, compute_expected_history(extracts, spec))
    assert len(list_data_files(table, [1])) == 3


def test_history_schema_evolves_with_new_columns_and_wider_types(table, frame):
    spec = Snapshot("id", track=ALL_COLUMNS, check_key=False)
    run_snapshot(table, frame("id INT, n INT", (1, 1), (2, 1)), spec, jan(1))
    with_tier = frame("id INT, n INT, tier STRING", (1, 1, None), (2, 1, "x"))
    run_snapshot(table, with_tier, spec, jan(2))
    run_snapshot(table, frame("id INT, n BIGINT", (1, 2**40), (2, 1)), spec, jan(3))
    assert_rows(
        table.read().select("id", "n", "tier", "valid_to"),
        [
            (1, 1, None, jan(3)),
            (1, 2**40, None, None),
            (2, 1, None, jan(2)),
            (2, 1, "x", None),
        ],
    )


def test_legacy_history_allows_multiple_open_versions(table, frame):
    high_date = datetime(2099, 12, 31)
    columns = HistoryColumns("h_id", "h_edit", "h_from", "h_to", open_end=high_date)
    schema = "id INT, h_id STRING, h_edit TIMESTAMP_NTZ, h_from TIMESTAMP_NTZ, h_to TIMESTAMP_NTZ"
    legacy_rows = [
        (1, "x", None, jan(day), end)
        for day, end in [(1, None), (2, high_date), (9, None)]
    ]
    build_table(table, frame(schema, *legacy_rows))
    source = frame("id INT, edited TIMESTAMP_NTZ", (1, jan(5)))
    run_snapshot(
        table, source, Snapshot("id", updated_at="edited", columns=columns), jan(10)
    )
    assert_rows(
        table.read().select("h_from", "h_to"),
        [(jan(1), jan(5)), (jan(2), jan(5)), (jan(9), None), (jan(5), high_date)],
    )


def test_snapshot_rejects_null_and_duplicate_keys_without_writing(
    database, table, frame
):
    source = frame(
        STATUS_SCHEMA, (1, "a"), (1, "b"), (1, "c"), (None, "a"), (None, "a")
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        run_snapshot(table, source, STATUS_SNAPSHOT, jan(1))
    assert exc_info.value.counts == {"null_key_rows": 2, "repeated_keys": 1}
    assert list_relation_names(database) == []


def test_snapshot_rejects_invalid_targets_and_options(table, frame):
    source = frame(STATUS_SCHEMA, (1, "a"))
    with pytest.raises(InvalidTargetError, match="view"):
        run_snapshot(build_view(table, "SELECT 1 AS id"), source, STATUS_SNAPSHOT)
    build_table(table, first_versions(source, STATUS_SNAPSHOT, jan(1)))
    with pytest.raises(InvalidTargetError, match="is_deleted"):
        run_snapshot(
            table, source, Snapshot("id", "status", on_delete=OnDelete.TOMBSTONE)
        )
    with pytest.raises(InvalidTargetError, match="since"):
        renamed_columns = HistoryColumns(valid_from="since")
        run_snapshot(table, source, Snapshot("id", "status", columns=renamed_columns))
    with pytest.raises(ConfigError, match="valid_to"):
        first_versions(
            source.withColumnRenamed("status", "valid_to"), Snapshot("id", "id"), jan(1)
        )
    with pytest.raises(ConfigError):
        Snapshot("id")
