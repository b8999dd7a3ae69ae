"""Uploaded survey CSV files.

Two readers: one for CSV files on storage (header line, declared schema or
inference), and one that parses a table of raw upload lines in place, so
that each parsed row keeps the file name and line number it came from.
Both use Spark's CSV parser with the same options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardioscope.schema import ANSWER_FIELDS, ANSWERS, WIRE_NAMES, WIRE_SCHEMA

# Parser options shared by both readers: doubled quotes inside a quoted field
# stand for one quote, text is kept untrimmed and an empty field is null.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

BOM = "\ufeff"
ANSWER_DDL = ", ".join(f"{c} {'DOUBLE' if numeric else 'STRING'}" for _, c, numeric in ANSWER_FIELDS)


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType | None = WIRE_SCHEMA,
                   infer: bool = False) -> DataFrame:
    """Read CSV files with a header line, under ``schema`` or inferring types."""
    reader = spark.read.options(**CSV_OPTIONS).option("header", True)
    if infer:
        reader = reader.option("inferSchema", True)
    elif schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def to_table_names(df: DataFrame) -> DataFrame:
    """Rename wire-named answer columns to table names."""
    mapping = {w: c for w, c, _ in ANSWER_FIELDS if w in df.columns}
    return df.withColumnsRenamed(mapping)


def _strip_line(line: F.Column) -> F.Column:
    """Drop one trailing carriage return; it ends the line and is not data."""
    return F.regexp_replace(line, "\r$", "")


def data_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
               line_col: str = "line") -> DataFrame:
    """The lines that hold a record, with ``text``: the line without its carriage return.

    Each file's first line is its header.  Skipped: the header, blank lines,
    and lines equal to the file's header once a leading byte-order mark and a
    trailing carriage return are removed.

    The header of each file is attached with an equi-join on file name
    (one row per file on the small side), which adaptive execution splits
    when one file holds most lines.
    """
    text = _strip_line(F.col(line_col))
    norm = F.regexp_replace(text, f"^{BOM}", "")
    first = lines.groupBy(file_col).agg(F.min(line_no_col).alias("_first_no"))
    headers = (
        lines.join(first, [file_col])
        .where(F.col(line_no_col) == F.col("_first_no"))
        .select(file_col, "_first_no", norm.alias("_header"))
    )
    return lines.join(headers, [file_col], "left").where(
        (F.col(line_no_col) != F.col("_first_no"))
        & (F.trim(text) != F.lit(""))
        & (norm != F.col("_header"))
    ).select(*lines.columns, text.alias("text"))


def parsed_answers(text: str = "text") -> list[F.Column]:
    """The 19 answers of a data line under the fixed schema.

    Fields map by position to the header's 19 wire names and come out under
    table names; text is kept as written (empty is null), unparsable numbers
    are null for that field only, missing trailing fields are null and extra
    fields are ignored.
    """
    # Fields map by position, so the parse schema can use table names.
    parsed = F.from_csv(F.col(text), ANSWER_DDL, CSV_OPTIONS)
    return [parsed[c].alias(c) for c in ANSWERS]


def field_count(text: str = "text") -> F.Column:
    """Number of fields of a line: its commas outside double quotes, and one."""
    unquoted = F.regexp_replace(text, '"(?:[^"]|"")*+(?:"|$)', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parse_upload_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line") -> DataFrame:
    """Parse raw upload lines under the fixed 19-field schema, keeping their origin."""
    return data_lines(lines, file_col, line_no_col, line_col).select(file_col, line_no_col, *parsed_answers())


def header_line() -> str:
    """The header line of an upload: the 19 wire names, comma-separated."""
    return ",".join(WIRE_NAMES)
