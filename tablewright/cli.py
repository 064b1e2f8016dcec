"""Build and maintain warehouse tables. Interrupted commands can be rerun."""

from __future__ import annotations

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from tablewright.errors import ChangeRejectedError
from tablewright.history import OnDelete, Snapshot, run_snapshot
from tablewright.operators.build import build_table
from tablewright.operators.deletions import DeleteByKey
from tablewright.operators.incremental import LoadConfig, load_batch, run_incremental
from tablewright.operators.microbatch import MicrobatchModel, backfill, load_recent
from tablewright.operators.schema_change import OnSchemaChange
from tablewright.operators.seeds import load_seed
from tablewright.periods import PERIODS, as_utc, utc_now
from tablewright.plans import Inputs
from tablewright.quality.contracts import Contract
from tablewright.quality.profile import profile_catalog
from tablewright.session import build_session
from tablewright.shop.jobs import discover_jobs
from tablewright.shop.marts.build import build_shop, open_finance_database
from tablewright.shop.marts.refresh import refresh_shop
from tablewright.sources.csv_files import CsvFiles
from tablewright.warehouse import Database, Layout, Partitioning
from tablewright.warehouse.layout import PARTITION_COLUMN

Command = Callable[[Database, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if the change was rejected."""
    options = _build_parser().parse_args(argv)
    try:
        location = f"{options.location}/{options.database}"
        options.run(Database.open(build_session(), options.database, location), options)
    except ChangeRejectedError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0


def _run_seed(database: Database, options: Namespace) -> None:
    """Load CSV files into a table, replacing its rows."""
    files = CsvFiles(options.path, options.delimiter)
    column_types = dict(options.type)
    load_seed(database[options.table], files, column_types, options.full_refresh)


def _run_table(database: Database, options: Namespace) -> None:
    """Materialize the result of a SQL query as a table."""
    result_df = database.spark.sql(options.query).drop(PARTITION_COLUMN)
    build_table(
        database[options.table],
        result_df,
        _layout_from_options(options),
        options.contract,
    )


def _run_load(database: Database, options: Namespace) -> None:
    """Load one batch: upsert if a key is given, otherwise append."""
    delete_strategy = (
        DeleteByKey(options.key, options.predicate) if options.key else None
    )
    config = LoadConfig(
        delete_strategy,
        options.on_schema_change,
        options.contract,
        _layout_from_options(options),
    )
    table = database[options.table]
    batch_df = database.spark.read.parquet(options.path)
    if options.full_refresh:
        run_incremental(table, lambda existing_df: batch_df, config, full_refresh=True)
    else:
        load_batch(table, batch_df, config, options.batch_id)


def _run_backfill(database: Database, options: Namespace) -> None:
    """Backfill an event-time range slice by slice, resuming if previously interrupted."""
    backfill(
        database[options.table],
        *_build_microbatch_model(database, options),
        options.begin,
        options.end,
    )


def _run_load_recent(database: Database, options: Namespace) -> None:
    """Load the current time slice and reload recent slices to pick up late-arriving rows."""
    model, inputs = _build_microbatch_model(database, options)
    table = database[options.table]
    load_recent(table, model, inputs, options.begin, options.now, options.lookback)


def _run_snapshot(database: Database, options: Namespace) -> None:
    """Snapshot a full extract into an SCD Type 2 history table."""
    spec = Snapshot(options.key, options.track, options.updated_at, options.on_delete)
    extract_df = database.spark.read.parquet(options.path)
    run_snapshot(database[options.table], extract_df, spec, options.now)


def _run_show(database: Database, options: Namespace) -> None:
    """Print the first rows of a table."""
    database[options.table].read().show(options.limit, truncate=False)


def _run_catalog(database: Database, options: Namespace) -> None:
    """Print every column with its type, row count and null count."""
    relations = database.relations()
    column_count = sum(len(relation.read().columns) for relation in relations)
    profile_catalog(relations).show(column_count, truncate=False)


def _run_build_shop(database: Database, options: Namespace) -> None:
    """Build the full shop warehouse from a folder of CSV files."""
    build_shop(
        database.spark, options.path, options.location, database.name, options.now
    ).show()


def _run_refresh_shop(database: Database, options: Namespace) -> None:
    """Refresh the shop warehouse from an orders extract."""
    order_mart = open_finance_database(database.spark, options.location, database.name)[
        "mart_orders"
    ]
    refresh_shop(
        database, database.spark.read.parquet(options.path), options.now, order_mart
    )


def _run_shop_job(database: Database, options: Namespace) -> None:
    """Run a shop job on a folder of source tables and print the first result rows."""
    job = discover_jobs()[options.job]
    job_kwargs = (
        {"database": database}
        if "database" in inspect.signature(job).parameters
        else {}
    )
    job(database.spark, options.path, **job_kwargs).show(options.limit, truncate=False)


def _layout_from_options(options: Namespace) -> Layout:
    partitioning = (
        Partitioning.by_time(*options.partition_by) if options.partition_by else None
    )
    return Layout(partitioning, shard_key=options.shard_key, sort_key=options.sort_key)


def _build_microbatch_model(
    database: Database, options: Namespace
) -> tuple[MicrobatchModel, Inputs]:
    source_df = database.spark.read.parquet(options.path)
    model = MicrobatchModel(
        lambda inputs: inputs["source"],
        options.event_time,
        options.period,
        options.slices_per_job,
    )
    return model, Inputs.of({"source": source_df}, {"source": options.event_time})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    parser.add_argument(
        "--location", required=True, help="the folder that holds the databases"
    )
    parser.add_argument("--database", default="shop")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    column_kwargs = {"nargs": "+", "default": (), "metavar": "COLUMN"}
    now_kwargs = {
        "type": as_utc,
        "default": utc_now(),
        "help": "the time of the run; by default now",
    }

    def add_command(name: str, handler: Command, *positional_args: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser.add_argument

    def add_table_options(add_option: Callable) -> Callable:
        add_option("--contract", type=Contract, help="the columns, as in CREATE TABLE")
        add_option("--partition-by", nargs=2, metavar=("COLUMN", "PERIOD"))
        add_option("--shard-key", **column_kwargs)
        add_option("--sort-key", **column_kwargs)
        return add_option

    def add_microbatch_options(add_option: Callable) -> Callable:
        add_option("--event-time", required=True, metavar="COLUMN")
        add_option("--begin", required=True, type=as_utc)
        add_option("--period", choices=PERIODS, default="day")
        add_option("--slices-per-job", type=int, default=1)
        return add_option

    add_option = add_command("seed", _run_seed, "table", "path")
    add_option("--delimiter", default=",")
    add_option(
        "--type", nargs=2, action="append", default=[], metavar=("COLUMN", "TYPE")
    )
    add_option("--full-refresh", action="store_true", help="replace the schema too")

    add_table_options(add_command("table", _run_table, "table", "query"))

    add_option = add_table_options(add_command("load", _run_load, "table", "path"))
    add_option("--key", **column_kwargs)
    add_option(
        "--predicate",
        action="append",
        default=[],
        help="SQL that a replaced row must meet",
    )
    add_option(
        "--on-schema-change", choices=list(map(str, OnSchemaChange)), default="ignore"
    )
    add_option(
        "--batch-id", help="do nothing if this is the batch that the table took last"
    )
    add_option(
        "--full-refresh", action="store_true", help="replace the table by this batch"
    )

    add_option = add_microbatch_options(
        add_command("backfill", _run_backfill, "table", "path")
    )
    add_option("--end", required=True, type=as_utc)

    add_option = add_microbatch_options(
        add_command("load-recent", _run_load_recent, "table", "path")
    )
    add_option("--now", **now_kwargs)
    add_option("--lookback", type=int, default=1)

    add_option = add_command("snapshot", _run_snapshot, "table", "path")
    add_option("--key", required=True, **column_kwargs)
    add_option("--track", help="the columns whose changes count, or *", **column_kwargs)
    add_option("--updated-at", metavar="COLUMN")
    add_option("--on-delete", choices=list(map(str, OnDelete)), default="ignore")
    add_option("--now", **now_kwargs)

    add_command("show", _run_show, "table")("--limit", type=int, default=5)
    add_command("catalog", _run_catalog)
    add_command("build-shop", _run_build_shop, "path")("--now", **now_kwargs)
    add_command("refresh-shop", _run_refresh_shop, "path")("--now", **now_kwargs)

    shop_job_parser = subparsers.add_parser("shop-job", help=_run_shop_job.__doc__)
    job_subparsers = shop_job_parser.add_subparsers(
        required=True, dest="job", metavar="JOB"
    )
    for name, job in sorted(discover_jobs().items()):
        subparser = job_subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(run=_run_shop_job)
        subparser.add_argument("path")
        subparser.add_argument("--limit", type=int, default=20)
    return parser
