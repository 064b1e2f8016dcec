"""Test sink idempotency: process one micro-batch, crash after writing the next, then replay it."""

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.history import OnDelete, Snapshot
from tablewright.operators.microbatch import MicrobatchModel
from tablewright.quality.contracts import Contract
from tablewright.streaming import catch_up, read_arrivals, sinks
from tests.support import assert_rows, list_data_files, jan


@pytest.fixture
def feed(spark, frame, tmp_path, monkeypatch):
    """Return a function that writes rows to the landing directory and streams them to a sink.

    With ``crash``, the query fails before checkpointing and is restarted to replay the batch.
    """
    landing_dir = tmp_path / "arrivals"
    original_for_each_arrival = sinks._for_each_arrival

    def for_each_arrival_with_crash(stream, apply):
        def apply_then_crash(batch):
            apply(batch)
            raise RuntimeError("stopped before the checkpoint")

        return original_for_each_arrival(stream, apply_then_crash)

    def write_and_run(sink, schema, *rows, crash=False):
        def run_query():
            stream = read_arrivals(spark, str(landing_dir), schema)
            catch_up(sink(stream), str(tmp_path / "checkpoint"))

        frame(schema, *rows).write.parquet(
            str(landing_dir / str(len(list(landing_dir.glob("*")))))
        )
        if crash:
            with monkeypatch.context() as patched:
                patched.setattr(sinks, "_for_each_arrival", for_each_arrival_with_crash)
                with pytest.raises(
                    StreamingQueryException, match="before the checkpoint"
                ):
                    run_query()
        run_query()

    return write_and_run


def test_rows_are_appended_exactly_once(database, table, feed):
    def sink(stream):
        return sinks.append_to(
            stream, table, Contract("id INT NOT NULL"), database["quarantine"]
        )

    feed(sink, "id INT", (1,), (1,))
    feed(sink, "id INT", (1,), (None,), crash=True)
    assert_rows(table, [(1,)] * 3)
    assert_rows(database["quarantine"], [(None,)])


def test_upserting_batches_together_matches_sequential_upserts(database, table, feed):
    def sink(stream):
        return sinks.upsert_to(stream, table, "id", "batch", database["quarantine"])

    feed(sink, "batch INT, id INT", (1, 1), (1, 2), (1, 3), (1, None))
    feed(
        sink, "batch INT, id INT", (2, 1), (2, 2), (3, 1), (3, 1), (3, None), crash=True
    )
    assert_rows(table, [(3, 1), (3, 1), (2, 2), (1, 3)])
    assert_rows(database["quarantine"], [(1, None), (3, None)])


def test_only_days_with_new_or_late_rows_are_recomputed(database, table, feed):
    def count_by_day(inputs):
        return (
            inputs["events"]
            .selectExpr("CAST(at AS DATE) AS day")
            .groupBy("day")
            .count()
        )

    def sink(stream):
        model = MicrobatchModel(count_by_day, "day", slices_per_job=None)
        return sinks.summarize_to(stream, "at", database["events"], model, table)

    feed(sink, "at TIMESTAMP_NTZ", (jan(1),), (jan(2),))
    unaffected_files = list_data_files(table, [2020010200])
    feed(sink, "at TIMESTAMP_NTZ", (jan(1, 9),), (jan(20),), (None,), crash=True)
    assert_rows(table, [(jan(1).date(), 2), (jan(2).date(), 1), (jan(20).date(), 1)])
    assert unaffected_files and unaffected_files < list_data_files(table)


def test_replayed_extracts_are_not_reapplied(table, feed):
    def sink(stream):
        spec = Snapshot("id", track="tier", on_delete=OnDelete.CLOSE)
        return sinks.snapshot_to(
            stream, table, "at", spec, lambda extract: extract.drop("at")
        )

    schema = "id INT, tier STRING, at TIMESTAMP_NTZ"
    feed(sink, schema, (1, "a", jan(1)), (2, "a", jan(1)))
    feed(sink, schema, (1, "b", jan(2)), (1, "a", jan(3)), crash=True)
    assert_rows(
        table.read().select("id", "tier", "valid_to"),
        [(1, "a", jan(2)), (1, "b", jan(3)), (1, "a", None), (2, "a", jan(2))],
    )
