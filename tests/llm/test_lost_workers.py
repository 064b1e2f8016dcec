"""Tests that query results are unchanged when Spark recomputes stages after worker loss."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

import pytest

from tablewright.llm import queries
from tablewright.session import run_concurrently
from tests.support import assert_rows

SHUFFLING_QUERIES = [
    queries.near_duplicate_groups,
    queries.language_scores,
    queries.repeated_passages,
    queries.embedding_groups,
    queries.source_mix,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.token_file_index,
]


@contextmanager
def losing_workers(spark, jobs_between_losses=4):
    """Simulate losing the only worker every few jobs, which invalidates all shuffle output."""
    jvm_context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_worker_losses():
        next_loss_job_id = loss_count = 0
        while not stop_event.wait(0.02):
            if (
                job_id := max(tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )
                next_loss_job_id = job_id + jobs_between_losses
                loss_count = loss_count + 1
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_worker_losses)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 0


@pytest.fixture(scope="module")
def rows_of(spark, test_data):
    return lambda query: list(
        map(tuple, query(spark, str(test_data / "sf0.001")).collect())
    )


@pytest.fixture(scope="module")
def undisturbed(spark, rows_of):
    results = run_concurrently(
        spark, [partial(rows_of, query) for query in SHUFFLING_QUERIES]
    )
    return dict(zip(SHUFFLING_QUERIES, results))


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, rows_of, undisturbed, query
):
    with losing_workers(spark):
        rows = rows_of(query)
    assert_rows(rows, undisturbed[query])
