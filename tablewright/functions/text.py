"""String functions that Spark lacks or defines differently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.columns import ColumnOrName, as_column
from tablewright.errors import ConfigError


def hash_value(value: ColumnOrName) -> Column:
    """Return the MD5 hex digest of ``value`` cast to a string, preserving nulls."""
    return F.md5(as_column(value).cast("string"))


def hash_fields(*fields: ColumnOrName) -> Column:
    """Build a surrogate key from the MD5 hex digest of ``fields``.

    Fields are cast to strings and joined with ``|``. Nulls are treated as empty strings.
    """
    string_fields = [
        F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields
    ]
    return F.md5(F.concat_ws("|", *string_fields))


def split_part(text: ColumnOrName, delimiter: Column | str, position: int) -> Column:
    """Split ``text`` on a literal delimiter and return the part at the 1-based ``position``.

    An out-of-range position returns null, to distinguish it from an empty part. The delimiter can
    be a constant or a column. An empty delimiter leaves the string unsplit.
    """
    if position < 1:
        raise ConfigError(f"pieces are numbered from 1, not {position}")
    text = as_column(text)
    delimiter = F.lit(delimiter)
    delimiter_bytes = F.octet_length(text) - F.octet_length(F.replace(text, delimiter))
    delimiter_count = F.coalesce(
        F.try_divide(delimiter_bytes, F.octet_length(delimiter)), F.lit(0)
    )
    return F.when(
        delimiter_count >= position - 1, F.split_part(text, delimiter, F.lit(position))
    )
