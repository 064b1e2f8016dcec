"""Apply each write operation in random order and compare the table with an in-memory reference."""

import random

import pytest

from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey, DeleteBySlice
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.operators.maintenance import delete_where, update_where
from tablewright.periods import TimeRange, time_literal
from tablewright.warehouse import Index, Layout, Partitioning
from tests.support import assert_rows, jan

SCHEMA = "id INT, at TIMESTAMP_NTZ"
TIMESTAMPS = [jan(day, hour) for day in (1, 2, 3) for hour in (0, 12)]
LAYOUTS = {
    "days and shards": Layout(
        Partitioning.by_time("at"), shard_key="id", shards=2, sort_key="at"
    ),
    "signed ids and an index": Layout(Partitioning("id DIV 2"), indexes=[Index("at")]),
}


def random_rows(chance):
    ids = [None, *range(-4, 5)]
    return [(chance.choice(ids), chance.choice([None, *TIMESTAMPS])) for _ in range(6)]


def append(table, rows, incoming, chance):
    load_batch(table, incoming)
    return rows + incoming.collect()


def upsert(table, rows, incoming, chance):
    load_batch(table, incoming, LoadConfig(DeleteByKey("id")))
    incoming_ids = {row.id for row in incoming.collect()} - {None}
    return [row for row in rows if row[0] not in incoming_ids] + incoming.collect()


def replace_slice(table, rows, incoming, chance):
    start, end = sorted(chance.sample(TIMESTAMPS, 2))
    load_batch(table, incoming, LoadConfig(DeleteBySlice("at", TimeRange(start, end))))
    return [
        row for row in rows if not (row[1] and start <= row[1] < end)
    ] + incoming.collect()


def delete(table, rows, incoming, chance):
    max_id = chance.randrange(4)
    delete_where(table, f"id > {max_id}")
    return [row for row in rows if row[0] is None or row[0] <= max_id]


def update(table, rows, incoming, chance):
    timestamp = chance.choice(TIMESTAMPS)
    update_where(table, {"id": "-id", "at": time_literal(timestamp)}, "id < -1")
    return [(-row[0], timestamp) if (row[0] or 0) < -1 else row for row in rows]


CHANGES = [append, upsert, replace_slice, delete, update]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_results_are_independent_of_layout(table, frame, layout):
    rng = random.Random(layout)
    rows = random_rows(rng) * 2
    build_table(table, frame(SCHEMA, *rows), LAYOUTS[layout])
    for apply_change in rng.sample(CHANGES, len(CHANGES)):
        rows = apply_change(table, rows, frame(SCHEMA, *random_rows(rng)), rng)
        assert_rows(table, rows)
