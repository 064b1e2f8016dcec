"""CSV ingestion. Each loader takes a target database and a folder of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.build import build_view
from tablewright.operators.seeds import load_valid_files, load_valid_records, load_seed
from tablewright.session import create_report_df
from tablewright.shop.sources import source_types
from tablewright.sources.csv_files import CsvFiles
from tablewright.warehouse import Database

CONTACT_TYPES = {
    "contact_id": "bigint",
    "first_name": "string",
    "email": "string",
    "ip_address": "string",
    "birthday": "timestamp_ntz",
}

# Schema inference would read code as a number, flag_text as a boolean and lot as a date.
# Only the columns mapped to None are inferred.
VOUCHER_TYPES = {
    "voucher_id": "bigint",
    "code": "string",
    "active": "boolean",
    "flag_text": "string",
    "issued_at": "timestamp_ntz",
    "lot": "string",
    "due_word": None,
    "weekday": None,
    "face_value": "decimal(12,2)",
}


def load_orders(
    database: Database, folder: str, full_refresh: bool = False
) -> DataFrame:
    """Overwrite ``orders`` with a CSV export and return the ``orders_by_status`` view over it.

    The view is created on the first load and persists across later loads.
    """
    orders = database["orders"]
    view = database["orders_by_status"]
    load_seed(orders, CsvFiles(folder), source_types("raw_orders"), full_refresh)
    if not view.exists():
        summary_sql = f"""
            SELECT status, count(*) AS order_count,
                   min(order_date) AS first_date, max(order_date) AS last_date
            FROM {orders}
            GROUP BY status
        """
        build_view(view, summary_sql)
    return view.read()


def load_contacts(database: Database, folder: str) -> DataFrame:
    """Load and return ``contacts``, writing invalid records to ``contacts_quarantine``."""
    contacts = database["contacts"]
    quarantine = database["contacts_quarantine"]
    load_valid_records(
        contacts, CsvFiles(folder), list(CONTACT_TYPES), CONTACT_TYPES, quarantine
    )
    return contacts.read()


def load_vouchers(database: Database, folder: str) -> DataFrame:
    """Load and return ``vouchers`` with the declared types. Values that fail to cast are null."""
    vouchers = database["vouchers"]
    files = CsvFiles(folder)
    declared_types = {
        name: data_type for name, data_type in VOUCHER_TYPES.items() if data_type
    }
    load_valid_records(
        vouchers, files, list(VOUCHER_TYPES), declared_types, null_bad_values=True
    )
    string_casts = {
        name: F.col(name).cast("string")
        for name in VOUCHER_TYPES.keys() - declared_types.keys()
    }
    return vouchers.read().withColumns(string_casts)


def load_vouchers_as_inferred(database: Database, folder: str) -> DataFrame:
    """Load ``vouchers_inferred`` using schema inference and report each column's inferred type."""
    columns = load_valid_records(
        database["vouchers_inferred"], CsvFiles(folder), len(VOUCHER_TYPES)
    )
    rows = [
        (index, column.value_count, column.kind)
        for index, column in enumerate(columns, start=1)
    ]
    schema = "column_index INT, value_count BIGINT, inferred_type STRING"
    return create_report_df(database.spark, rows, schema)


def load_leads(database: Database, folder: str) -> DataFrame:
    """Load only fully valid pipe-delimited files into ``leads``, and report on every file."""
    return load_valid_files(
        database["leads"], CsvFiles(folder, delimiter="|"), list(CONTACT_TYPES)
    )
