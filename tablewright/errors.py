"""Exceptions raised when the library rejects a change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class ChangeRejectedError(Exception):
    """A change was rejected, leaving all published tables unmodified."""


class ConfigError(ChangeRejectedError, ValueError):
    """Options conflict or reference something that does not exist."""


class InvalidTargetError(ChangeRejectedError):
    """The existing target relation does not support this change."""


class IncompleteCommitError(ChangeRejectedError):
    """A table cannot be read because a commit is in progress or was interrupted."""


class SchemaMismatchError(ChangeRejectedError):
    """The incoming schema does not match the expected schema."""

    def __init__(
        self, added: Sequence[str], missing: Sequence[str], retyped: Sequence[str]
    ):
        self.added = tuple(added)
        self.missing = tuple(missing)
        self.retyped = tuple(retyped)
        schema_diff = {"added": added, "missing": missing, "retyped": retyped}
        details = [
            f"{label}: {', '.join(names)}"
            for label, names in schema_diff.items()
            if names
        ]
        super().__init__(f"columns differ ({'; '.join(details)})")

    @property
    def columns(self) -> list[str]:
        """Sorted names of all mismatched columns."""
        return sorted({*self.added, *self.missing, *self.retyped})


class ConstraintViolationError(ChangeRejectedError):
    """Rows violate an enforced constraint.

    ``counts`` holds the number of violations per column or violation type. ``rows`` is the number
    of violating rows, if known.
    """

    def __init__(self, rule: str, counts: Mapping[str, int], rows: int | None = None):
        self.rule = rule
        self.counts = dict(counts)
        self.rows = rows
        details = ", ".join(f"{name}: {count}" for name, count in counts.items())
        super().__init__(f"{rule} ({details})")
