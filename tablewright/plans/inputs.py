"""Model inputs: full tables, event-time slices, or empty DataFrames with only a schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tablewright.periods import TimeSelection
from tablewright.warehouse import Database, Relation


@dataclass(frozen=True)
class Inputs:
    """A model's input tables, accessed by name, e.g. ``inputs["orders"]``.

    Attributes:
        find: Resolves a table name to a stored relation or DataFrame.
        event_times: Maps table names to their event-time column, for tables that have one.
    """

    find: Callable[[str], Relation | DataFrame]
    event_times: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        tables: Database | Mapping[str, Relation | DataFrame],
        event_times: Mapping[str, str] | None = None,
    ) -> Inputs:
        """Create inputs from a database or a mapping of names to tables."""
        return cls(tables.__getitem__, event_times or {})

    def __getitem__(self, name: str) -> DataFrame:
        source = self.find(name)
        return source.read() if isinstance(source, Relation) else source

    def within(self, times: TimeSelection) -> Inputs:
        """Filter the inputs to ``times`` at the scan. Tables with no event time are read in full."""

        def filter_input(name: str) -> Relation | DataFrame:
            source = self.find(name)
            event_time = self.event_times.get(name)
            if event_time is None:
                return source
            if isinstance(source, Relation):
                return source.read_times(event_time, times)
            return source.filter(times.contains(event_time))

        return replace(self, find=filter_input)

    def emptied(self) -> Inputs:
        """Return empty versions of these inputs for a dry run. Spark optimizes away their scans."""
        return replace(self, find=lambda name: self[name].limit(0))
