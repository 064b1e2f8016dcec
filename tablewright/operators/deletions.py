"""Strategies for selecting the target rows that an incremental load deletes before inserting."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.columns import (
    Condition,
    Names,
    all_of,
    as_expression,
    as_tuple,
    is_false_or_null,
    quoted,
    require_columns,
)
from tablewright.errors import ConfigError
from tablewright.periods import TimeRange, TimeSelection
from tablewright.skew import mask_key_partitioning
from tablewright.warehouse import Writer


class DeleteStrategy(ABC):
    """Determines which target rows are deleted and which are retained."""

    @abstractmethod
    def check(self, columns: Sequence[str]) -> None:
        """Raise if the table is missing a column that the strategy requires."""

    @abstractmethod
    def removed(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the target rows to delete."""

    @abstractmethod
    def kept(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the target rows to retain."""

    def partitions(self, writer: Writer, incoming: DataFrame) -> list[int]:
        """Return the partitions that must be rewritten."""
        return writer.partitions_with(lambda target: self.removed(target, incoming))


@dataclass
class DeleteByKey(DeleteStrategy):
    """Deletes target rows whose key matches an incoming row. Keys containing a null never match.

    Attributes:
        key: One or more key columns.
        predicates: Additional conditions that a target row must meet to be deleted. They never
            filter incoming rows. Unqualified names refer to the target row; ``incoming.NAME``
            refers to an entry of ``incoming_columns`` or ``incoming_summary``.
        incoming_columns: Incoming columns that the predicates reference. A target row is deleted
            if any incoming row with the same key satisfies the predicates.
        incoming_summary: Named aggregates over the incoming rows of each key. Prefer these to
            ``incoming_columns`` where equivalent, e.g. ``max(day) >= day`` instead of checking
            every day: each target row is then compared once, however many rows share its key.
        keys: The keys to delete. Defaults to the keys of the incoming rows.
    """

    key: Names
    predicates: Condition | Sequence[Condition] = ()
    incoming_columns: Names = ()
    incoming_summary: Mapping[str, Condition] = field(default_factory=dict)
    keys: DataFrame | None = None

    def __post_init__(self) -> None:
        self.key, self.predicates = as_tuple(self.key), as_tuple(self.predicates)
        self.incoming_columns = as_tuple(self.incoming_columns)
        if not self.key:
            raise ConfigError("a key needs at least one column")

    def check(self, columns: Sequence[str]) -> None:
        require_columns(columns, self.key, "the key")

    def removed(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        return target.join(self._per_key(incoming), self._matches(), "left_semi")

    def kept(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        return target.join(self._per_key(incoming), self._matches(), "left_anti")

    def _per_key(self, incoming: DataFrame) -> DataFrame:
        """Reduce the incoming rows to the distinct values the join needs, before the shuffle."""
        df = incoming if self.keys is None else self.keys
        group_cols = [
            quoted(name) for name in dict.fromkeys(self.key + self.incoming_columns)
        ]
        aggs = [
            as_expression(sql).alias(name)
            for name, sql in self.incoming_summary.items()
        ]
        df = (
            df.groupBy(group_cols).agg(*aggs)
            if aggs
            else df.select(group_cols).distinct()
        )
        columns = [
            mask_key_partitioning(name).alias(f"_key{i}")
            for i, name in enumerate(self.key)
        ]
        if predicate_cols := [*self.incoming_columns, *self.incoming_summary]:
            columns.append(F.struct(*map(quoted, predicate_cols)).alias("incoming"))
        return df.select(columns)

    def _matches(self) -> Column:
        key_conditions = [
            f"{quoted(name)} = _key{i}" for i, name in enumerate(self.key)
        ]
        return all_of([*key_conditions, *self.predicates])


@dataclass
class DeleteBySlice(DeleteStrategy):
    """Deletes target rows whose event time falls within ``times``, regardless of incoming rows.

    Predicates further restrict the delete. With no time bound and no predicate, nothing is deleted.
    """

    event_time: str
    times: TimeSelection = field(default_factory=TimeRange)
    predicates: Condition | Sequence[Condition] = ()

    def __post_init__(self) -> None:
        self.predicates = as_tuple(self.predicates)

    def check(self, columns: Sequence[str]) -> None:
        require_columns(columns, [self.event_time], "the event time")

    def removed(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        return target.filter(self._matches())

    def kept(self, target: DataFrame, incoming: DataFrame) -> DataFrame:
        return target.filter(is_false_or_null(self._matches()))

    def partitions(self, writer: Writer, incoming: DataFrame) -> list[int]:
        overlapping = writer.relation.partitions_in(self.event_time, self.times)
        if overlapping is not None and not self.predicates:
            return overlapping
        return writer.partitions_with(
            lambda target: self.removed(target, incoming), overlapping
        )

    def _matches(self) -> Column:
        if self.times.is_unbounded and not self.predicates:
            return F.lit(False)
        return all_of([self.times.contains(self.event_time), *self.predicates])
