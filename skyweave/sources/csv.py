"""Read and write comma-separated UTF-8 files. Quotes are escaped by doubling, and backslashes are literal.

By default each record is one line, which keeps files splittable. With ``multi_line``, quoted fields may contain line
breaks and each file is read by a single task. A path may be a file or a directory of part files.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from skyweave.functions.aggregates import null_count
from skyweave.model import TableSpec
from skyweave.operators.fields import empty_to_null
from skyweave.operators.joins import lookup_join
from skyweave.storage.scratch import materialize, snapshot

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would cause NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches one field and its trailing comma. Quotes only escape commas when the field starts with a quote.
_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+,'
_OPEN_QUOTE_PATTERN = '^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"'
_FILE_SPLIT_KEY = ["_file", "_split_start"]


class MalformedFileError(ValueError):
    """A raw file cannot be parsed unambiguously."""


class UnclosedQuoteError(MalformedFileError):
    """A raw line ends inside a quoted field."""


class TooManyFieldsError(MalformedFileError):
    """A raw line has more fields than its layout, so its values cannot be mapped to columns by position."""


class CsvWriteStats(NamedTuple):
    """The header of a CSV output and the metrics collected while writing it."""

    header: str
    row_count: int
    empty_fields: int
    multi_line: bool


def read_headerless(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read ``fields`` by position as strings, adding a 1-based ``line_no`` across the files in name order.

    Short lines are padded with nulls and blank lines are skipped. Extra fields or an unclosed quote raise a
    ``MalformedFileError``. The files are parsed eagerly and materialized, so line numbers stay stable across
    downstream reads and task retries.
    """
    if not multi_line:
        _check_unclosed_quotes(spark, path)
    schema = ", ".join(f"{name} string" for name in [*fields, "_irregular_line"])
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line)
    parsed_df = reader.csv(path, schema, columnNameOfCorruptRecord="_irregular_line")
    with_metadata_df = parsed_df.selectExpr(
        "*",
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split_start",
        "monotonically_increasing_id() AS _sequence",
    )
    corrupt_record = col("_irregular_line")
    line_with_extra_fields = when(
        corrupt_record.rlike(f"^(?:{_FIELD_PATTERN}){{{len(fields)}}}"), corrupt_record
    )
    lines = snapshot(
        with_metadata_df,
        long_lines=F.count(line_with_extra_fields),
        example=F.min(line_with_extra_fields),
    )
    if count := lines.metrics["long_lines"]:
        raise TooManyFieldsError(
            f"{count} line(s) of {path} have more than {len(fields)} fields, such as: {lines.metrics['example']}"
        )
    return lookup_join(
        lines.rows, _compute_split_offsets(lines.rows), _FILE_SPLIT_KEY
    ).selectExpr("_sequence + _shift AS line_no", *fields)


def _check_unclosed_quotes(spark: SparkSession, path: str) -> None:
    """Raise if a line ends inside quotes. Spark would close the quote and parse the remainder as a new record."""
    unclosed_df = spark.read.text(path).filter(
        col("value").contains('"') & col("value").rlike(_OPEN_QUOTE_PATTERN)
    )
    count, example = unclosed_df.agg(F.count("*"), F.min("value")).first()
    if count:
        hint = "If fields may hold line breaks, read with multi_line"
        raise UnclosedQuoteError(
            f"{count} line(s) of {path} end inside quotes. {hint}. One of them is: {example}"
        )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the offset that converts each file split's consecutive sequence numbers to global line numbers.

    The unpartitioned window stays small because it has only one row per input split.
    """
    splits_df = lines_df.groupBy(*_FILE_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.max("_sequence").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy(*_FILE_SPLIT_KEY)) - col("last")
    return materialize(splits_df.select(*_FILE_SPLIT_KEY, offset.alias("_shift")))


def read_typed(
    spark: SparkSession, path: str, table: TableSpec, multi_line: bool = False
) -> DataFrame:
    """Read CSV with a header, applying the table schema by position. Empty fields are null; malformed values fail."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(
        path, table.schema, header=True, mode="FAILFAST"
    )


def write_with_header(df: DataFrame, path: str) -> CsvWriteStats:
    """Write CSV part files with a header to a new directory. Nulls and empty strings become empty fields."""
    observation = Observation()
    concatenated = concat_ws(
        "", *(name for name, sql_type in df.dtypes if sql_type == "string")
    )
    multi_line = (
        count_if(concatenated.contains("\n") | concatenated.contains("\r")) > 0
    ).alias("multi_line")
    metrics = (
        F.count("*").alias("row_count"),
        null_count(df.columns).alias("empty_fields"),
        multi_line,
    )
    empty_to_null(df).observe(observation, *metrics).write.options(**_CSV_OPTIONS).csv(
        path, header=True
    )
    return CsvWriteStats(",".join(df.columns), **observation.get)
