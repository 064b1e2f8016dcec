"""Tests for CSV loading. All data is synthetic, including the deliberately malformed lines."""

import csv
import random
from datetime import date, datetime

import pytest

from tablewright.errors import ConfigError, SchemaMismatchError
from tablewright.operators.build import build_view
from tablewright.operators.seeds import load_valid_files, load_valid_records, load_seed
from tablewright.sources.csv_files import CsvFiles
from tablewright.sources.csv_types import infer_types
from tests.support import JOB_FAILURE, assert_rows


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that writes CSV files to a new temporary directory."""

    def write_csv_files(delimiter=",", **contents):
        csv_dir = tmp_path_factory.mktemp("csv")
        for name, text in contents.items():
            (csv_dir / f"{name}.csv").write_bytes(text.encode())
        return CsvFiles(str(csv_dir), delimiter)

    return write_csv_files


def test_inferred_type_fits_all_values(frame):
    cases = {
        ("007", "-1", None): ("integer", "bigint"),
        ("1", "-22.50", "0.125"): ("number", "decimal(5,3)"),
        ("1", "1234567890123456789", None): ("number", "decimal(19,0)"),
        ("1" * 39, "1", "1"): ("number", "string"),
        ("TRUE", "false", None): ("boolean", "boolean"),
        ("2020-02-29", None, None): ("date", "date"),
        ("2020-02-29", "2020-01-01 23:59:59.123456", None): (
            "datetime",
            "timestamp_ntz",
        ),
        ("2020-02-29", "2019-02-29", None): ("text", "string"),
        ("2020-02-29", "today", None): ("text", "string"),
        ("1", "true", None): ("text", "string"),
        ("1", "３", None): ("text", "string"),
        ("1", "2\n", None): ("text", "string"),
        (None, None, None): ("text", "string"),
    }
    schema = ", ".join(f"c{i} STRING" for i in range(len(cases)))
    inferred = infer_types(frame(schema, *zip(*cases, strict=True)))
    assert [(c.kind, c.data_type.simpleString()) for c in inferred] == list(
        cases.values()
    )
    assert [c.value_count for c in inferred] == [
        3 - values.count(None) for values in cases
    ]


def test_numbers_exceeding_decimal_precision_keep_all_digits(table, deliver):
    numbers = ["1" * 39, "9007199254740993", "0.10"]
    load_seed(table, deliver(a="\n".join(["n", *numbers])))
    assert_rows(table, [(number,) for number in numbers])


@pytest.mark.parametrize("note", ["one line", "a\r\nb\n\n6|c|\r"])
def test_load_seed_preserves_values(table, deliver, note):
    files = deliver(
        "|",
        mixed=f'id|code|day\n6|"{note}"|2020-01-02\r\n',
        marked='\ufeffid|code|day\r\n1|007|2020-01-01\r\n2|""|\r\n',
        plain='id|code|day\n3||\n4|" a|""b"" \\"|\n5| \\N |\n',
        empty="id|code|day\n",
    )
    assert_rows(
        load_seed(table, files, {"CODE": "string"}),
        [
            (1, "007", date(2020, 1, 1)),
            (2, "", None),
            (3, None, None),
            (4, ' a|"b" \\', None),
            (5, " \\N ", None),
            (6, note, date(2020, 1, 2)),
        ],
    )


def test_reload_preserves_schema_and_full_refresh_replaces_it(database, table, deliver):
    load_seed(table, deliver(a="id,code\n1,x\n"))
    view = build_view(database["ids"], f"SELECT id FROM {table}")
    assert_rows(load_seed(table, deliver(a="code,id\n007,2\n")), [(2, "007")])
    with pytest.raises(SchemaMismatchError):
        load_seed(table, deliver(a="id,other\n3,007\n"))
    assert_rows(
        load_seed(table, deliver(a="id,other\n3,007\n"), full_refresh=True), [(3, 7)]
    )
    assert_rows(view, [(3,)])


def test_invalid_seed_leaves_table_unchanged(table, deliver):
    load_seed(table, deliver(a="id,code\n1,x\n"))
    with pytest.raises(ConfigError):
        load_seed(table, deliver(a="id;code\n2;y\n"), full_refresh=True)
    for contents in [
        {"a": "id,code\n2,y,spare\n"},
        {"a": "id,code\ntwo,y\n"},
        {"a": "id,code\n2,3\n", "b": "code,id\n2,3\n"},
        {"a": 'id,code\n2,"\n"\n', "b": "code,id\n2,3\n"},
        {"a": 'id,code\n2,"never closed\n3,y\n'},
        {"a": 'id,code\n2,"\n",spare\n'},
    ]:
        with pytest.raises(JOB_FAILURE):
            load_seed(table, deliver(**contents))
    assert_rows(table, [(1, "x")])


@pytest.mark.parametrize(
    "line", ["1.26,2020-01-01", "1.2,2021", "1.2,2020-01-01 10:00:00"]
)
def test_reload_rejects_lossy_casts(table, deliver, line):
    load_seed(table, deliver(a="price,day\n1.5,2020-01-01\n"))
    load_seed(table, deliver(a="price,day\n2.50,2020-01-02\n"))
    with pytest.raises(JOB_FAILURE, match="does not convert"):
        load_seed(table, deliver(a=f"price,day\n{line}\n"))
    assert_rows(table, [(2.5, date(2020, 1, 2))])


def random_records(alphabet):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) or None for _ in range(3)]
        for _ in range(2000)
    ]
    return [["a", "b", "c"], *records, ['"' * 20_000, "x," * 20_000, None]]


def test_fields_written_by_csv_module_round_trip(spark, tmp_path):
    records = random_records(
        ['"', ",", "\\", " ", "\t", "#", "x", "é", "🌿", "\u2028", "\0"]
    )
    with open(tmp_path / "random.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(records)
    with CsvFiles(str(tmp_path)).lines(spark) as lines:
        assert [line.fields for line in lines.orderBy("line_no").collect()] == records


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved_across_file_splits(
    spark, tmp_path, settings, line_end
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = random_records(['"', ",", "\\", " ", "#", "x", "🌿", "\n", "\r"])
    records += [["x\r\n" * 5000, "y", "z"]]
    with open(tmp_path / "random.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    assert_rows(CsvFiles(str(tmp_path)).records(spark), records[1:])


def test_large_file_is_read_in_multiple_partitions(spark, deliver, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = deliver(a="id,size\n" + '1,"a ""b"""\n2,5" disk\n' * 500).records(spark)
    assert records.selectExpr("spark_partition_id()").distinct().count() > 2
    assert_rows(records, [("1", 'a "b"'), ("2", '5" disk')] * 500)


def test_line_numbers_continue_across_splits_and_part_files(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, bounds in {"a.csv": [1, 601], "b.csv": [1, 5, 400, 402]}.items():
        (tmp_path / f"file_name={name}").mkdir()
        for part in range(len(bounds) - 1):
            text = "".join(
                f"{line_no}\n" for line_no in range(bounds[part], bounds[part + 1])
            )
            (tmp_path / f"file_name={name}" / f"piece-{part}").write_text(text)
    line_counts = {"a.csv": 600, "b.csv": 401}
    expected = [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    with CsvFiles(str(tmp_path)).lines(spark) as lines:
        assert_rows(lines.drop("fields"), expected)
    assert not spark.catalog.listDatabases("csv_*")


def test_invalid_lines_are_quarantined(database, table, deliver):
    valid_lines = ['1,"Lim, ""Jo""",2020-01-01 00:00:00.5', "", ',"",']
    lines = ["\ufeffid,name,at", *valid_lines, "x,a,", "2,b", " "]
    files = deliver(a="\r\n".join(lines))
    quarantine = database["quarantine"]
    load_valid_records(
        table, files, 3, {"id": "int", "at": "timestamp_ntz"}, quarantine
    )
    assert table.read().columns == ["id", "name", "at"]
    assert_rows(
        table, [(1, 'Lim, "Jo"', datetime(2020, 1, 1, 0, 0, 0, 500_000)), (None,) * 3]
    )
    assert_rows(
        quarantine,
        [
            ("a.csv", 5, "x,a,", "id is no int"),
            ("a.csv", 6, "2,b", "does not have 3 fields"),
            ("a.csv", 7, " ", "does not have 3 fields"),
        ],
    )


def test_invalid_files_are_skipped_without_blocking_valid_files(table, deliver):
    files = deliver(
        "|",
        good='a|b\n"1|1"|2\n\n3|\n',
        bare="\ufeffa|b\r\n",
        short="a|b\n4|5\n\n6\n7\n",
        other="a;b\n8|9\n",
        late="\na|b\n",
        empty="",
        _hidden="a|b\n10|11\n",
    )
    assert_rows(
        load_valid_files(table, files, ["a", "b"]),
        [
            ("good.csv", "loaded", 2, None),
            ("bare.csv", "loaded", 0, None),
            ("short.csv", "bad_record", 0, 4),
            ("other.csv", "bad_header", 0, 1),
            ("late.csv", "bad_header", 0, 1),
            ("empty.csv", "bad_header", 0, 1),
            ("_hidden.csv", "bad_name", 0, None),
        ],
    )
    assert_rows(table, [("1|1", "2"), ("3", None)])
    with pytest.raises(ConfigError, match="_hidden.csv"):
        load_seed(table, files)
