"""Test the shop's entry points (build, refresh and partner file loads) on small input files."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tablewright.cli import main
from tablewright.session import unique_name
from tablewright.shop.loads import files
from tablewright.shop.marts import refresh
from tablewright.shop.marts.build import build_shop, open_finance_database
from tablewright.shop.sources import SCHEMAS
from tablewright.warehouse import Database, Relation
from tests.support import SimulatedCrash, assert_rows, jan, list_relation_names

# All customer records in these files are synthetic test data.
RAW_FILES = {
    "raw_customers": b'id,first_name,last_name\n1,Ada,""\n2,,Lim\n',
    "raw_orders": b"id,user_id,order_date,status\r\n1,1,2020-01-01,placed\r\n2,1,,x\r\n2,9,,x\r\n",
    "raw_payments": b"id,order_id,payment_method,amount\n1,1,coupon,150\n2,2,cash,1\n",
}


def test_interrupted_build_can_be_rerun_and_refreshed(
    spark, frame, tmp_path, monkeypatch
):
    for table, content in RAW_FILES.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "delivery.csv").write_bytes(content)
    db_name = unique_name("shop")
    location = str(tmp_path / "warehouse")
    original_rename = Relation.rename

    def crash_on_customer_mart(relation, to):
        if to.name == "mart_customers":
            raise SimulatedCrash
        original_rename(relation, to)

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(Relation, "rename", crash_on_customer_mart)
        build_shop(spark, str(tmp_path), location, db_name, jan(1))

    assert_rows(
        build_shop(spark, str(tmp_path), location, db_name, jan(1)),
        [
            ("raw_customers", "table", 2, None),
            ("raw_orders", "table", 3, None),
            ("raw_payments", "table", 2, Decimal(151)),
            ("stg_customers", "view", 2, None),
            ("stg_orders", "view", 3, None),
            ("stg_payments", "view", 2, Decimal("1.51")),
            ("mart_orders", "table", 3, Decimal("1.52")),
            ("mart_customers", "table", 2, Decimal("1.51")),
        ],
    )
    shop = Database(spark, db_name)
    assert not [name for name in list_relation_names(shop) if "__" in name]
    assert_rows(shop["raw_customers"], [(1, "Ada", ""), (2, None, "Lim")])
    assert_rows(
        shop["order_history"].read().select("order_id", "valid_from"), [(1, jan(1))]
    )
    assert shop["test_results"].read().count() == 20
    assert shop["catalog"].read().count() == 38

    extract_path = str(tmp_path / "extract")
    frame(
        SCHEMAS["raw_orders"], (1, 1, None, "shipped"), (3, 8, None, None)
    ).write.parquet(extract_path)
    target_args = ["--location", location, "--database", db_name]
    assert (
        main([*target_args, "refresh-shop", extract_path, "--now", "2020-01-02"]) == 0
    )
    assert_rows(shop["refresh_log"], [(jan(2), 2, Decimal("1.50"), 2, 1, 1)])
    assert (
        open_finance_database(spark, location, db_name)["mart_orders"].read().count()
        == 2
    )


def test_refresh_is_logged_once_across_retries(database, frame, monkeypatch):
    frame(SCHEMAS["raw_customers"]).write.saveAsTable(str(database["raw_customers"]))
    frame(SCHEMAS["raw_payments"]).write.saveAsTable(str(database["raw_payments"]))
    extract = frame(SCHEMAS["raw_orders"], (1, None, None, "placed"))

    def crash(*args):
        raise SimulatedCrash

    with monkeypatch.context() as patched, pytest.raises(SimulatedCrash):
        patched.setattr(refresh, "load_with", crash)
        refresh.refresh_shop(database, extract, jan(1), database["mart_orders"])
    for _ in range(2):
        refresh.refresh_shop(database, extract, jan(1), database["mart_orders"])
    assert_rows(database["refresh_log"], [(jan(1), 1, None, 1, 0, 0)])


def test_declared_voucher_types_avoid_lossy_inference(database, tmp_path):
    (tmp_path / "vouchers.csv").write_text(
        f"{','.join(files.VOUCHER_TYPES)}\n"
        "1,007,true,TRUE,2020-01-01 00:00:00,2020-01-02,today,Sat,5\n"
    )
    assert_rows(
        files.load_vouchers(database, str(tmp_path)),
        [(1, "007", True, "TRUE", jan(1), "2020-01-02", "today", "Sat", Decimal(5))],
    )
    files.load_vouchers_as_inferred(database, str(tmp_path))
    assert_rows(
        database["vouchers_inferred"],
        [(1, 7, True, True, datetime(2020, 1, 1), date(2020, 1, 2), "today", "Sat", 5)],
    )
