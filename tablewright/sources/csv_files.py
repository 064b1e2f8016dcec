"""Read CSV files with a header row, either as records or line by line.

Lines end in LF or CRLF, and a byte-order mark is ignored. A field may be double-quoted, with inner
quotes escaped by doubling. Whitespace is not trimmed, and backslash is not an escape character.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.session import materialize
from tablewright.warehouse import Database
from tablewright.warehouse.files import FileSystemClient

_COMMON_DELIMITERS = ",;|\t"
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
# Success markers and checksum files that Hadoop writes alongside the data.
_MARKER_FILE = re.compile(r"_SUCCESS|\..*\.crc")


@dataclass(frozen=True)
class CsvFiles:
    """A CSV file or a directory of CSV files.

    A very large file may be supplied as a ``file_name=NAME`` directory of part files, split at line
    boundaries and ordered by name. ``lines`` reads these parts as a single file called ``NAME``.
    """

    path: str
    delimiter: str = ","

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ConfigError(f"{self.delimiter!r} cannot be a delimiter")

    def records(self, spark: SparkSession) -> DataFrame:
        """Read records as string columns. A mismatched header or malformed line fails the job.

        An empty field is null, and a quoted empty field is an empty string. File blocks are read in
        parallel. Line breaks inside quotes are preserved; if an initial scan finds any, the lines
        are reassembled into records, which costs two shuffles.
        """
        self.require_readable(spark)
        records_df = spark.read.csv(
            self.path,
            sep=self.delimiter,
            escape='"',
            charToEscapeQuoteEscaping='"',
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            # With Spark's default of "", quoted empty strings would also become null.
            nullValue=uuid.uuid4().hex,
        )
        if len(records_df.columns) == 1 and set(records_df.columns[0]) & set(
            _COMMON_DELIMITERS
        ):
            raise ConfigError(
                f"{self.delimiter!r} doesn't split the header {records_df.columns[0]}"
            )
        unclosed_quote_pattern = (
            rf"\A(?:{self._field}{self._delimiter})*+{_OPEN_QUOTE}\z"
        )
        is_multiline = F.col("value").contains('"') & F.col("value").rlike(
            unclosed_quote_pattern
        )
        if spark.read.text(self.path).filter(is_multiline).count():
            return self._joined_records(spark, records_df.columns)
        return records_df

    def unread_files(self, spark: SparkSession) -> dict[str, int]:
        """Return the sizes of the empty or hidden (e.g. ``_a``) data files that Spark skips."""
        return {
            name: size
            for name, size in FileSystemClient(spark, self.path)
            .file_sizes(self.path)
            .items()
            if (not size or name.startswith(("_", ".")))
            and not _MARKER_FILE.fullmatch(name)
        }

    def require_readable(self, spark: SparkSession) -> None:
        """Raise ``ConfigError`` if Spark would skip a non-empty data file."""
        if hidden_files := [
            name for name, size in self.unread_files(spark).items() if size
        ]:
            raise ConfigError(
                f"Spark cannot read files named like {hidden_files}; rename them"
            )

    @contextmanager
    def lines(self, spark: SparkSession) -> Iterator[DataFrame]:
        """Yield all lines, even if malformed: ``file_name``, ``line_no``, ``line`` and ``fields``.

        ``fields`` is an array in which empty fields are null. File blocks are parsed once, in
        parallel, into a temporary table scoped to the ``with`` block. Line numbers are derived from
        per-block line counts, so no file has to be shuffled into a single partition.
        """
        with Database.temporary(spark, "csv") as temp_db:
            self._parsed(spark).write.saveAsTable(str(temp_db["lines"]))
            lines_df = temp_db["lines"].read()
            file_window = Window.partitionBy("file_name").orderBy("block")
            prior_line_count = F.sum("size").over(file_window) - F.col("size")
            (
                lines_df.groupBy("file_name", "block")
                .agg(F.count("*").alias("size"), F.min("place").alias("first_place"))
                .select(
                    "block",
                    (prior_line_count + 1 - F.col("first_place")).alias("shift"),
                )
                .write.saveAsTable(str(temp_db["blocks"]))
            )
            line_no = (F.col("place") + F.col("shift")).alias("line_no")
            line = F.coalesce("line", F.array_join("fields", self.delimiter, "")).alias(
                "line"
            )
            joined_df = lines_df.join(temp_db["blocks"].read(), "block")
            yield joined_df.select("file_name", line_no, line, "fields")

    def _parsed(self, spark: SparkSession) -> DataFrame:
        """Parse each line into ``fields``, keeping the raw line only if it contains quotes."""
        line = F.col("line")
        lines_df = self._placed(spark).withColumn("line", _strip_trailing_cr(line))
        raw_line = F.when(line.contains('"'), line)
        return lines_df.withColumns({"fields": self._split(line), "line": raw_line})

    def _placed(self, spark: SparkSession) -> DataFrame:
        """Read lines with their file ``block`` and a ``place`` ID that is consecutive within it."""
        return self._text(spark).selectExpr(
            "file_name",
            "struct(_metadata.file_path, _metadata.file_block_start) AS block",
            "monotonically_increasing_id() AS place",
            "value AS line",
        )

    def _joined_records(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """Reassemble multiline records, which may cross block boundaries.

        Within a file, lines with an odd number of quotes alternately open and close these records.
        """
        quote_parity = (
            F.length("line") - F.length(F.replace(F.col("line"), F.lit('"')))
        ) % 2
        lines_df = materialize(
            self._placed(spark).withColumn("odd", quote_parity), "csv_lines"
        )
        file_window = Window.partitionBy("block.file_path").orderBy("block")
        block_aggs = F.sum("odd").alias("odd"), F.min("place").alias("first")
        blocks_df = lines_df.groupBy("block").agg(*block_aggs)
        blocks_df = blocks_df.select(
            "block",
            (F.sum("odd").over(file_window) - F.col("odd")).alias("earlier"),
            F.first("first").over(file_window).alias("header_place"),
        )
        boundary_count = F.col("earlier") + F.sum("odd").over(
            Window.partitionBy("block").orderBy("place")
        )
        is_multiline = (boundary_count % 2 == 1) | (F.col("odd") == 1)
        record_id = F.when(is_multiline, -F.ceil(boundary_count / 2)).otherwise(
            F.col("place")
        )
        record_text = F.expr(
            r"listagg(line, '\n') WITHIN GROUP (ORDER BY block, place)"
        )
        records_df = (
            lines_df.join(blocks_df, "block")
            .withColumn("record", record_id)
            .groupBy("block.file_path", "record")
            .agg(
                _strip_trailing_cr(record_text).alias("text"),
                F.bool_or(F.col("place") == F.col("header_place")).alias("is_header"),
            )
        )
        return self._checked_columns(records_df.filter("text != ''"), columns)

    def _checked_columns(self, records_df: DataFrame, columns: list[str]) -> DataFrame:
        text = F.col("text")
        is_header = F.col("is_header")
        field_pattern = rf'(?:{_OPEN_QUOTE}"|[^"{self._delimiter}]*+)'
        record_pattern = rf"\A{field_pattern}(?:{self._delimiter}{field_pattern}){{{len(columns) - 1}}}+\z"
        fields = F.transform(
            self._as_written(text), lambda f: F.when(f != "", _unquote(f))
        )
        header_matches = F.transform(fields, lambda f: F.lower(f)) == F.lit(
            [c.lower() for c in columns]
        )
        error_message = F.concat(
            F.lit("malformed CSV record or header: "), text.substr(1, 200)
        )
        is_record = F.when(
            text.rlike(record_pattern) & (~is_header | header_matches), ~is_header
        )
        return (
            records_df.filter(is_record.otherwise(F.raise_error(error_message)))
            .select(fields.alias("fields"))
            .select(
                [
                    F.get("fields", index).alias(name)
                    for index, name in enumerate(columns)
                ]
            )
        )

    def _text(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option("lineSep", "\n")
        text_df = reader.text(self.path)
        if "file_name" in text_df.columns:
            return reader.schema("value STRING, file_name STRING").text(self.path)
        return text_df.withColumn("file_name", F.col("_metadata.file_name"))

    @property
    def _delimiter(self) -> str:
        return rf"\x{{{ord(self.delimiter):x}}}"

    @property
    def _field(self) -> str:
        return rf'(?:{_OPEN_QUOTE}"|(?!")[^{self._delimiter}]*+)'

    def _as_written(self, line: Column) -> Column:
        field_pattern = rf'({_OPEN_QUOTE}"|[^{self._delimiter}]*+){self._delimiter}'
        return F.regexp_extract_all(
            F.concat(line, F.lit(self.delimiter)), F.lit(field_pattern)
        )

    def _split(self, line: Column) -> Column:
        fields = F.when(
            line.contains('"'), F.transform(self._as_written(line), _unquote)
        )
        fields = fields.otherwise(F.split(line, self._delimiter))
        return F.transform(fields, lambda text: F.when(text != "", text))


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.like('"%"'), unquoted).otherwise(text)


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
