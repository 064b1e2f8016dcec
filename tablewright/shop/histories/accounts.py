"""SCD Type 2 customer account histories, built from weekly full extracts of the account table.

An extract may contain exact duplicates, but never conflicting rows for an id. Deduplicating by
key therefore drops only exact duplicates, reuses the shuffle that the snapshot already needs, and
makes a separate key check unnecessary.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConstraintViolationError
from tablewright.history import (
    ALL_COLUMNS,
    OnDelete,
    Snapshot,
    run_snapshot,
    snapshot_extracts,
)
from tablewright.quality.keys import key_summaries
from tablewright.session import run_concurrently
from tablewright.shop.sources import read_source, estimate_source_shards
from tablewright.sources.deliveries import get_first_batch, get_last_batch
from tablewright.warehouse import Database, Relation

logger = logging.getLogger(__name__)

KEY_CANDIDATES = {
    "id": ["id"],
    "email": ["email"],
    "id_first_name": ["id", "first_name"],
}

TIMESTAMP_SNAPSHOT = Snapshot(key="id", updated_at="updated_at", check_key=False)
ALL_COLUMNS_SNAPSHOT = Snapshot(key="id", track=ALL_COLUMNS, check_key=False)


def snapshot_new_extracts(
    history: Relation, extracts: DataFrame, spec: Snapshot, row_filter: str = "true"
) -> DataFrame:
    """Snapshot each new extract, using whichever columns it has, and return the history.

    Rows that fail ``row_filter`` are treated as absent. The snapshot runs even if no rows pass.
    """

    def prepare_extract(extract: DataFrame) -> DataFrame:
        return (
            extract.filter(row_filter)
            .drop("extracted_at")
            .dropDuplicates(list(spec.key))
        )

    return snapshot_extracts(
        history, extracts, "extracted_at", spec, prepare_extract
    ).read()


def account_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the account history, adding a version whenever an account's ``updated_at`` advances."""
    database = database or Database.scratch(spark, "histories")
    extracts = _read_profile_extracts(
        spark, data_dir, "id", "email", "tier", "points", "updated_at"
    )
    spec = _with_source_shards(spark, data_dir, TIMESTAMP_SNAPSHOT)
    history = snapshot_new_extracts(database["account_history"], extracts, spec)
    return history.select(
        "id", "email", "tier", "points", "scd_id", "valid_from", "valid_to"
    )


def account_history_with_returns(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Like ``account_history``, but also record when accounts are deleted and reinserted.

    An account with a null ``updated_at`` is treated as absent.
    """
    database = database or Database.scratch(spark, "histories")
    extracts = _read_profile_extracts(
        spark, data_dir, "id", "email", "tier", "updated_at"
    )
    spec = _with_source_shards(
        spark, data_dir, replace(TIMESTAMP_SNAPSHOT, on_delete=OnDelete.TOMBSTONE)
    )
    history = snapshot_new_extracts(
        database["account_lives"], extracts, spec, "updated_at IS NOT NULL"
    )
    return history.select("id", "email", "tier", "is_deleted", "valid_from", "valid_to")


def email_tier_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Track the tier of each (account, email) pair, writing a tombstone when a pair is removed."""
    database = database or Database.scratch(spark, "histories")
    extracts = _read_profile_extracts(spark, data_dir, "id", "email", "tier")
    spec = Snapshot(
        ["id", "email"], track="tier", on_delete=OnDelete.TOMBSTONE, check_key=False
    )
    spec = _with_source_shards(spark, data_dir, spec)
    history = snapshot_new_extracts(
        database["email_history"], extracts, spec, "email IS NOT NULL"
    )
    return history.select(
        "id", "email", "tier", "is_deleted", "scd_id", "valid_from", "valid_to"
    )


def first_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a history from the first extract, with a key derived from id and first name."""
    key_expr = "concat(id, '-', first_name)"
    extracted_at, extract = get_first_batch(
        read_source(spark, data_dir, "profile_extracts"), "extracted_at"
    )
    accounts = (
        extract.filter("first_name IS NOT NULL")
        .selectExpr(
            "id", "first_name", f"{key_expr} AS snapshot_key", "email", "updated_at"
        )
        .distinct()
    )
    history = Database.scratch(spark, "histories")["account_history"]
    run_snapshot(
        history, accounts, Snapshot(key_expr, updated_at="updated_at"), extracted_at
    )
    return history.read().drop("first_name", "updated_at")


def account_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate key passes snapshot key validation in each extract.

    Also run an actual snapshot of the latest extract with each candidate. Only keys that pass
    validation produce a history table.
    """
    extracts = read_source(spark, data_dir, "profile_extracts")
    accounts = extracts.select(
        "extracted_at", "id", "email", "first_name", "tier"
    ).distinct()
    database = Database.scratch(spark, "histories")
    latest_batch = get_last_batch(accounts, "extracted_at")

    def try_snapshot(key_name: str) -> None:
        spec = Snapshot(KEY_CANDIDATES[key_name], track="tier")
        try:
            run_snapshot(
                database[f"accounts_by_{key_name}"],
                latest_batch.rows,
                spec,
                latest_batch.label,
            )
        except ConstraintViolationError as exc:
            logger.info("the run on key %s was refused: %s", key_name, exc)

    run_concurrently(
        spark, [partial(try_snapshot, key_name) for key_name in KEY_CANDIDATES]
    )
    return key_summaries(accounts, KEY_CANDIDATES, within="extracted_at").select(
        "extracted_at",
        "key_name",
        "source_rows",
        "null_key_rows",
        "repeated_keys",
        "accepted",
    )


def _read_profile_extracts(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_source(spark, data_dir, "profile_extracts").select(
        *columns, "extracted_at"
    )


def _with_source_shards(spark: SparkSession, data_dir: str, spec: Snapshot) -> Snapshot:
    return replace(
        spec, shards=estimate_source_shards(spark, data_dir, "profile_extracts")
    )
