import pytest

from tablewright.cli import main
from tablewright.session import unique_name
from tablewright.warehouse import Database
from tests.support import assert_rows, list_data_files, jan


@pytest.fixture
def database(spark):
    return Database(spark, unique_name("cli"))


@pytest.fixture
def run(database, tmp_path):
    target_args = [
        "--location",
        str(tmp_path / "warehouse"),
        "--database",
        database.name,
    ]
    return lambda *args: main([*target_args, *map(str, args)])


def test_seed_load_and_snapshot(run, database, frame, tmp_path, capsys):
    seed_path = tmp_path / "seed.csv"
    batch_path = tmp_path / "batch"
    seed_path.write_text("id;code\n1;007\n2;008\n")
    frame("id BIGINT, code STRING", (2, "new"), (3, "new")).write.parquet(
        str(batch_path)
    )

    assert (
        run("seed", "codes", seed_path, "--delimiter", ";", "--type", "code", "string")
        == 0
    )
    assert run("load", "codes", batch_path, "--key", "id", "--batch-id", "url 1") == 0
    assert run("load", "codes", batch_path, "--batch-id", "url 1") == 0
    assert run("load", "codes", batch_path, "--key", "nothing") == 1
    assert "nothing" in capsys.readouterr().err
    assert (
        run("table", "copy", f"SELECT * FROM {database['codes']}", "--sort-key", "id")
        == 0
    )
    assert_rows(database["copy"], [(1, "007"), (2, "new"), (3, "new")])

    assert (
        run(
            "snapshot",
            "history",
            batch_path,
            "--key",
            "id",
            "--track",
            "*",
            "--now",
            jan(1),
        )
        == 0
    )
    assert run("show", "history") == 0
    assert "2020-01-01 00:00:00" in capsys.readouterr().out
    assert run("catalog") == 0
    assert "valid_from" in capsys.readouterr().out


def test_backfill_and_scheduled_run(run, database, frame, tmp_path):
    events_path = tmp_path / "events"
    frame("at TIMESTAMP_NTZ", (jan(1),), (jan(2),), (jan(3),), (jan(4),)).write.parquet(
        str(events_path)
    )
    common_args = ["events", events_path, "--event-time", "at", "--begin", "2020-01-02"]
    assert run("backfill", *common_args, "--end", "2020-01-03") == 0
    assert (
        run("load-recent", *common_args, "--now", "2020-01-03T06:00", "--lookback", "0")
        == 0
    )
    assert_rows(database["events"], [(jan(2),), (jan(3),)])


def test_recurring_shop_job_resumes_from_existing_table(run, database, data_dir):
    assert run("shop-job", "latest_visits", data_dir) == 0
    files = list_data_files(database["latest_visits"])
    assert run("shop-job", "latest_visits", data_dir) == 0
    assert list_data_files(database["latest_visits"]) == files
