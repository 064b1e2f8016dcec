from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablewright.errors import ConfigError, ConstraintViolationError
from tablewright.operators.incremental import LoadConfig, load_batch
from tablewright.operators.microbatch import (
    MicrobatchModel,
    backfill,
    load_recent,
    reconcile,
    make_slice_load_config,
)
from tablewright.periods import (
    PERIODS,
    TimeRange,
    as_utc,
    period_number,
    period_number_column,
)
from tablewright.plans import Inputs, preview, sql_model
from tablewright.quality.contracts import Contract
from tests.support import (
    JOB_FAILURE,
    assert_rows,
    with_failing_column,
    list_data_files,
    final_plan,
    jan,
)

EVENT_SCHEMA = "at TIMESTAMP_NTZ, value INT"
FULL_RANGE_LOAD = make_slice_load_config("at", TimeRange())


def events_as_input(events_df):
    return Inputs.of({"events": events_df}, {"events": "at"})


def test_timestamps_convert_to_utc_and_ranges_split_at_period_boundaries():
    assert as_utc("2020-01-01T02:00:00.5+02:00") == datetime(
        2020, 1, 1, 0, 0, 0, 500_000
    )
    assert as_utc(date(2020, 1, 2)) == jan(2)
    assert TimeRange("2019-11-15", jan(10)).split("month") == [
        TimeRange("2019-11-15", "2019-12-01"),
        TimeRange("2019-12-01", jan(1)),
        TimeRange(jan(1), jan(10)),
    ]
    assert len(TimeRange(jan(1), jan(2)).split("hour", 5)) == 5
    assert TimeRange(jan(1), jan(1)).split("year") == []
    assert TimeRange(jan(1, 6), jan(3)).in_whole("day") == TimeRange(jan(1), jan(3))
    assert TimeRange(end=jan(3, 1)).in_whole("day") == TimeRange(end=jan(4))
    with pytest.raises(ConfigError):
        TimeRange(jan(2), jan(1))


def test_period_numbers_match_in_spark_and_python(frame):
    timestamps = [datetime.min, datetime(2020, 2, 29, 23, 59), datetime.max]
    df = frame("at TIMESTAMP_NTZ", *((timestamp,) for timestamp in timestamps))
    assert_rows(
        df.select([period_number_column(F.col("at"), period) for period in PERIODS]),
        [
            [period_number(timestamp, period) for period in PERIODS]
            for timestamp in timestamps
        ],
    )


@pytest.mark.parametrize(
    ("times", "predicates", "kept"),
    [
        (TimeRange(jan(2), jan(3)), (), [1, 3, 4]),
        (TimeRange(start=jan(2)), (), [1, 4]),
        (TimeRange(end=jan(2)), (), [2, 3, 4]),
        (TimeRange(start=jan(2)), "value != 3", [1, 3, 4]),
        (TimeRange(), "value > 2", [1, 2]),
        (TimeRange(), (), [1, 2, 3, 4]),
    ],
)
def test_slice_load_deletes_matching_rows_and_inserts_all_incoming(
    frame, times, predicates, kept
):
    existing_df = frame(EVENT_SCHEMA, (jan(1), 1), (jan(2), 2), (jan(3), 3), (None, 4))
    result_df = make_slice_load_config("at", times, predicates).result(
        existing_df, frame(EVENT_SCHEMA, (jan(1), 9))
    )
    assert sorted(row.value for row in result_df.collect()) == [*kept, 9]


def test_slice_load_overwrites_time_range_and_preserves_other_partitions(table, frame):
    rows = [
        (jan(1), 1),
        (jan(2, 5), 2),
        (jan(2, 6), 3),
        (jan(3), 4),
        (jan(4), 5),
        (None, 6),
    ]
    load_batch(table, frame(EVENT_SCHEMA, *rows), FULL_RANGE_LOAD)
    unaffected_files = list_data_files(table, [2020010100, 2020010400, 0])
    slice_config = make_slice_load_config("at", TimeRange(jan(2, 6), jan(4)))
    with pytest.raises(JOB_FAILURE):
        load_batch(
            table,
            with_failing_column(frame(EVENT_SCHEMA, (jan(2, 7), 7))),
            slice_config,
        )
    assert_rows(table, rows)
    load_batch(table, frame(EVENT_SCHEMA, (jan(2, 7), 7)), slice_config)
    assert sorted(row.value for row in table.read().collect()) == [1, 2, 5, 6, 7]
    assert len(unaffected_files) == 3 and unaffected_files < list_data_files(table)


def test_backfill_is_resumable_and_idempotent(table, frame):
    rows = [
        (jan(1, 0), 1),
        (jan(1, 1), 2),
        (jan(1, 1, 59), 3),
        (jan(1, 2), 4),
        (None, 5),
    ]
    inputs = events_as_input(frame(EVENT_SCHEMA, *rows))
    processed_slices = []

    def record_slice(inputs):
        processed_slices.append(sorted(row.value for row in inputs["events"].collect()))
        return inputs["events"]

    model = MicrobatchModel(record_slice, "at", period="hour")
    assert not backfill(table, model, inputs, jan(1), jan(1, 2), max_jobs=1)
    assert backfill(table, model, inputs, jan(1), jan(1, 2))
    assert processed_slices == [[1], [2, 3]]
    assert backfill(table, model, inputs, jan(1), jan(1, 2))
    assert processed_slices == [[1], [2, 3]] * 2
    assert_rows(table, rows[:3])


def test_load_recent_applies_lookback_and_catches_up_missed_runs(table, frame):
    model = MicrobatchModel(lambda inputs: inputs["events"], "at", slices_per_job=None)
    for run_day in (3, 4, 8):
        events_df = frame(
            EVENT_SCHEMA, *((jan(event_day), run_day) for event_day in range(1, 10))
        )
        load_recent(
            table, model, events_as_input(events_df), begin=jan(2), now=jan(run_day, 6)
        )
    assert_rows(
        table, [(jan(2), 3), (jan(3), 4), *((jan(day), 8) for day in range(4, 9))]
    )


def test_backfill_stops_on_contract_violation(table, frame):
    contract_config = LoadConfig(
        contract=Contract("at TIMESTAMP_NTZ, value INT NOT NULL")
    )
    model = MicrobatchModel(
        lambda inputs: inputs["events"], "at", options=contract_config
    )
    inputs = events_as_input(
        frame(EVENT_SCHEMA, (jan(1), 1), (jan(2), None), (jan(3), 3))
    )
    with pytest.raises(ConstraintViolationError):
        backfill(table, model, inputs, jan(1), jan(4))
    assert_rows(table, [(jan(1), 1)])


def test_reconcile_detects_changed_missing_and_extra_rows(table, frame):
    existing_rows = [(jan(1), 1), (jan(2), 2), (jan(3), 3), (jan(4), 4), (jan(4), 4)]
    source_rows = [(jan(1), None), (jan(2), 2), (jan(4), 5), (jan(4), 5), (jan(5), 6)]
    unaffected_files = list_data_files(
        load_batch(table, frame(EVENT_SCHEMA, *existing_rows), FULL_RANGE_LOAD),
        [2020010200],
    )
    report_df = reconcile(table, frame(EVENT_SCHEMA, *source_rows), "at")
    assert_rows(
        report_df.select("period_start", "rebuilt"),
        [(jan(d), d != 2) for d in range(1, 6)],
    )
    assert_rows(table, source_rows)
    assert unaffected_files < list_data_files(table)


def test_time_filter_is_pushed_down_and_dry_run_skips_scan(table, frame, settings):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    load_batch(
        table,
        frame(EVENT_SCHEMA, (jan(1), 1), (jan(2), 2), (jan(2, 9), 3)),
        FULL_RANGE_LOAD,
    )
    inputs = Inputs.of({"events": table, "untimed": table}, {"events": "at"})
    filtered_inputs = inputs.within(TimeRange(jan(2), jan(2, 9)))
    assert_rows(filtered_inputs["events"], [(jan(2), 2)])
    assert filtered_inputs["untimed"].count() == 3
    plan = final_plan(filtered_inputs["events"])
    assert "2020010200" in plan and "GreaterThanOrEqual(at," in plan
    assert "FileScan" not in final_plan(inputs.emptied()["events"])
    preview_df = preview(lambda inputs: inputs["events"].orderBy("value"), inputs, 1)
    assert "TakeOrderedAndProject" in final_plan(preview_df)


def test_sql_model_respects_input_filters(frame):
    model = sql_model(
        "SELECT value, '{{}}' FROM {events} UNION SELECT -value, '' FROM {events}"
    )
    inputs = events_as_input(frame(EVENT_SCHEMA, (jan(1), 1), (jan(2), 2)))
    assert_rows(model(inputs.within(TimeRange(start=jan(2)))), [(2, "{}"), (-2, "")])
    assert model(inputs.emptied()).isEmpty()
