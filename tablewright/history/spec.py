"""Configuration for SCD Type 2 history tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import Names, as_column, as_tuple, quoted, require_columns
from tablewright.errors import ConfigError
from tablewright.functions import hash_fields
from tablewright.periods import TimeLike, as_utc, time_literal
from tablewright.warehouse import Index

ALL_COLUMNS = "*"


class OnDelete(StrEnum):
    """How to handle an open version whose key was deleted from the source.

    Attributes:
        IGNORE: Leave it open.
        CLOSE: Close it at the run time.
        TOMBSTONE: Close it and insert a copy flagged as deleted, open until the key reappears.
    """

    IGNORE = "ignore"
    CLOSE = "close"
    TOMBSTONE = "tombstone"


@dataclass(frozen=True)
class HistoryColumns:
    """The names of the SCD metadata columns.

    If ``open_end`` is set, open versions end at that far-future time. A null end always means open.
    """

    scd_id: str = "scd_id"
    updated_at: str = "scd_updated_at"
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_deleted: str = "is_deleted"
    open_end: TimeLike | None = None

    @property
    def is_open(self) -> str:
        """SQL predicate that is true for an open version and false for a closed one."""
        end = quoted(self.valid_to)
        if self.open_end is None:
            return f"({end} IS NULL)"
        return f"({end} IS NULL OR {end} = TIMESTAMP_NTZ '{as_utc(self.open_end)}')"

    def start(self) -> Column:
        return as_column(self.valid_from)

    def end(self) -> Column:
        """Return the version's end time, or null if it is open."""
        return F.when(~F.expr(self.is_open), as_column(self.valid_to))


@dataclass
class Snapshot:
    """Configuration for versioning source rows.

    Attributes:
        key: One or more columns or SQL expressions that uniquely identify a row.
        track: Columns compared, with null-safe equality, to detect changes. ``ALL_COLUMNS``
            tracks every column in each run's source.
        updated_at: The source's update timestamp, used as the version start instead of the run
            time. If no columns are tracked, a row has changed when this is later than the start
            of its open version.
        on_delete: See ``OnDelete``.
        columns: See ``HistoryColumns``.
        check_key: Reject a source with duplicate or null keys. If neither can occur, disable this
            to save a shuffle of the keys.
        shards: Number of shards for a new history table, sharded by its key, which must be plain
            columns. Runs then shuffle only the source. See ``estimate_shard_count``.
        indexes: Indexes for a new history table. Like the next two options, they are stored with
            the table, so later runs need not repeat them.
        sort_key: The sort order of rows within each file.
        collation: The collation of string columns, also used to compare keys and tracked values.
    """

    key: Names
    track: Names = ()
    updated_at: str | None = None
    on_delete: OnDelete | str = OnDelete.IGNORE
    columns: HistoryColumns = HistoryColumns()
    check_key: bool = True
    shards: int | None = None
    indexes: Sequence[Index] = ()
    sort_key: Names = ()
    collation: str | None = None

    def __post_init__(self) -> None:
        self.key, self.track = as_tuple(self.key), as_tuple(self.track)
        self.on_delete = OnDelete(self.on_delete)
        if not self.key:
            raise ConfigError("a snapshot needs a key")
        if not self.track and not self.updated_at:
            raise ConfigError("a snapshot needs columns to track or an update time")

    @property
    def keeps_tombstones(self) -> bool:
        return self.on_delete is OnDelete.TOMBSTONE

    @property
    def bookkeeping_names(self) -> list[str]:
        names = self.columns
        delete_flag = [names.is_deleted] if self.keeps_tombstones else []
        return [
            names.scd_id,
            names.updated_at,
            names.valid_from,
            names.valid_to,
            *delete_flag,
        ]

    @property
    def key_columns(self) -> list[str]:
        """The unquoted key parts, which are valid column names unless they are expressions."""
        return [part.strip("`") for part in self.key]

    def key_parts(self) -> list[Column]:
        return [F.expr(part) for part in self.key]

    def tracked_among(self, source_columns: Sequence[str]) -> Sequence[str]:
        """Return the tracked columns, checking that they exist in ``source_columns``."""
        if self.track == (ALL_COLUMNS,):
            return source_columns
        require_columns(source_columns, self.track, "the list of tracked columns")
        return self.track

    def update_time(self, now: TimeLike | None) -> Column:
        """Return the start time for a new version of a source row."""
        if not self.updated_at:
            return time_literal(now)
        source_time = F.expr(self.updated_at).cast("timestamp_ntz")
        return F.coalesce(source_time, time_literal(now)) if self.track else source_time

    def opening(
        self, id_parts: Sequence[Column], start: Column, deleted: bool = False
    ) -> dict[str, Column]:
        """Return the SCD metadata values for a version that opens at ``start``.

        The version id is the hash of ``id_parts`` and ``start``.
        """
        open_end = time_literal(self.columns.open_end)
        values = [hash_fields(*id_parts, start), start, start, open_end, F.lit(deleted)]
        return dict(zip(self.bookkeeping_names, values, strict=False))
