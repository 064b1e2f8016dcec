"""Data contracts: the schema that a table guarantees to downstream consumers."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.columns import Names, as_column, as_tuple, quoted, require_columns
from tablewright.errors import ConstraintViolationError
from tablewright.schemas import conform_to_schema, require_same_columns


@dataclass(frozen=True)
class Contract:
    """A table schema declared in DDL, e.g. ``id BIGINT NOT NULL COMMENT 'Order', day DATE``.

    A table retains the contract it was built with. Column names, types and ``NOT NULL`` are
    enforced on every subsequent change, but ``VARCHAR`` length is not. Comments are stored with the
    table. Key, check and foreign key constraints are reported on but not enforced; see ``keys`` and
    ``constraints``.
    """

    columns: str
    primary_key: Names = ()
    unique_key: Names = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "primary_key", as_tuple(self.primary_key))
        object.__setattr__(self, "unique_key", as_tuple(self.unique_key))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Contract:
        return cls(**json.loads(text))

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in declared column order. Name or type mismatches raise before any scan."""
        require_columns(
            self.schema.names, self.primary_key + self.unique_key, "a declared key"
        )
        require_same_columns(self.schema, df.schema)
        return conform_to_schema(df, self.schema)

    def require_filled(self, df: DataFrame) -> None:
        """Raise if any ``NOT NULL`` column has nulls, reporting the number of violating rows."""
        if not self._required():
            return
        null_count_exprs = [
            F.count_if(as_column(name).isNull()) for name in self._required()
        ]
        total, *null_counts = (
            self.violating(df).agg(F.count("*"), *null_count_exprs).first()
        )
        if total:
            violations = {
                name: count
                for name, count in zip(self._required(), null_counts)
                if count
            }
            raise ConstraintViolationError(
                "rows have nulls in NOT NULL columns", violations, total
            )

    def satisfying(self, df: DataFrame) -> DataFrame:
        """Return the rows that satisfy every ``NOT NULL`` constraint."""
        return df.filter(f"NOT ({self._has_null()})")

    def violating(self, df: DataFrame) -> DataFrame:
        """Return rows that violate ``NOT NULL``. Parquet stats let scans skip null-free files."""
        return df.filter(self._has_null())

    def _required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    def _has_null(self) -> str:
        return (
            " OR ".join(f"{quoted(name)} IS NULL" for name in self._required())
            or "false"
        )
