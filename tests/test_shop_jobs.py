"""Test each shop job against its reference SQL, or against invariants if its output can vary."""

import math
import unicodedata
from collections import Counter

import pytest

from tablewright.shop.checks.profiles import event_cardinalities, event_delays
from tablewright.shop.jobs import discover_jobs, read_reference_sql
from tablewright.shop.layouts.tables import customers_by_similar_name
from tablewright.shop.reports.events import mobile_use
from tablewright.shop.sources import SCHEMAS, source_path
from tests.support import assert_rows, run_jobs, run_duckdb_query

JOBS = [job for job in discover_jobs().values() if read_reference_sql(job)]


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    selected_tests = {item.name for item in request.session.items}
    jobs = [
        job
        for job in JOBS
        if f"test_job_matches_its_sql[{job.__name__}]" in selected_tests
    ]
    return run_jobs(spark, jobs, data_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_sql(job, results, data_dir):
    columns, rows = results[job].result()
    expected_columns, expected_rows = run_duckdb_query(
        read_reference_sql(job), data_dir
    )
    assert columns == expected_columns
    assert expected_rows
    assert_rows(rows, expected_rows)


def test_mobile_use_returns_exact_aggregates_and_observed_kind_per_user(
    spark, data_dir
):
    sql = "SELECT user_id, bool_or(is_mobile), sum(is_mobile::INT), list(kind) FROM shop_events"
    _, expected = run_duckdb_query(f"{sql} GROUP BY user_id", data_dir)
    rows = mobile_use(spark, data_dir).collect()
    assert_rows([row[:3] for row in rows], [row[:3] for row in expected])
    kinds_by_user = {row[0]: row[3] for row in expected}
    assert all(row.some_kind in kinds_by_user[row.user_id] for row in rows)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    columns, [value_counts] = run_duckdb_query(
        "SELECT count(COLUMNS(*)) FROM shop_events", data_dir
    )
    _, [distinct_counts] = run_duckdb_query(
        "SELECT count(DISTINCT COLUMNS(*)) FROM shop_events", data_dir
    )
    rows = event_cardinalities(spark, data_dir).collect()
    assert [(row.column_name, row.value_count) for row in rows] == list(
        zip(columns, value_counts)
    )
    for row, exact_count in zip(rows, distinct_counts, strict=True):
        assert abs(row.distinct_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    _, daily_delays = run_duckdb_query(
        """SELECT event_time::DATE, list_sort(list(date_sub('second', event_time, loaded_at)))
           FROM shop_events WHERE event_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    rows_by_day = {
        row.event_day: row for row in event_delays(spark, data_dir).collect()
    }
    assert len(rows_by_day) == len(daily_delays)
    for day, delays in daily_delays:
        row, count = rows_by_day[day], len(delays)
        assert (row.event_count, row.max_delay) == (count, delays[-1])
        for quantile, estimate in [
            (0.5, row.p50_delay),
            (0.95, row.p95_delay),
            (0.99, row.p99_delay),
        ]:
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            assert (
                estimate in delays[min_rank - 1 : math.ceil((quantile + 0.002) * count)]
            )


def test_similar_names_are_grouped_ignoring_case_and_accents(spark, frame, tmp_path):
    names = [
        "Zélvey",
        "ZÉLVEY",
        "Ze\u0301lvey",
        "zelvey",
        "zelvey",
        "Zelvey ",
        "Quo",
        "",
        None,
    ]
    customers = frame(SCHEMAS["raw_customers"], *((1, name, None) for name in names))
    customers.write.parquet(source_path(tmp_path, "raw_customers"))

    def normalize(name):
        return (
            name
            and unicodedata.normalize("NFD", name).encode("ascii", "ignore").lower()
        )

    rows = customers_by_similar_name(spark, str(tmp_path)).collect()
    assert {normalize(row.first_name): row.customer_count for row in rows} == Counter(
        map(normalize, names)
    )
    assert ("Ze\u0301lvey", 5, 4) in map(tuple, rows)
