"""Batch loading of uploaded survey CSV files.

``load_uploads`` brings every line of the uploads to one of two tables: the
cleaned table, or the quarantine with the reason for the rejection.  Before a
line is appended, it is looked up in the table it belongs to.  So files can be
loaded again, in part or whole, and a run that died between or during the two
appends is completed by the next one, without a record of past runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.functions.columns import bmi_age_ratio, count_if
from cardioscope.operators.cleaning import BMI_HIGH, BMI_LOW, is_complete
from cardioscope.schema import ANSWERS
from cardioscope.session import job_dir, materialize, read_table, warehouse_name
from cardioscope.sources.csv_upload import (
    data_lines, field_count, parse_upload_lines, parsed_answers, read_csv_files, to_table_names,
)
from cardioscope.sources.sinks import append_rows, ensure_table

LOADED = "loaded"
#: Why a line is not loaded, in the order in which the reasons are tested.
REJECTIONS = ["malformed", "incomplete", "implausible"]
ORIGIN = ["file_name", "line_no"]

# Reference SQL: the outcome of every data line, counted by file.
LOAD_UPLOADS_SQL = r"""
WITH l AS (SELECT *, regexp_replace(line, '\r$', '') AS text, min(line_no) OVER (PARTITION BY file_name) AS first_no
           FROM survey_csv_lines),
h AS (SELECT *, first_value(replace(text, chr(65279), '')) OVER (PARTITION BY file_name ORDER BY line_no) AS header FROM l),
d AS (SELECT file_name, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS f FROM h
      WHERE line_no <> first_no AND trim(text) <> '' AND replace(text, chr(65279), '') <> header),
v AS (SELECT file_name, len(f) AS n,
             list_bool_and([f[i] <> '' FOR i IN [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 15]]) AS texts,
             [TRY_CAST(f[i] AS DOUBLE) FOR i IN [12, 13, 14, 16, 17, 18, 19]] AS x FROM d),
o AS (SELECT file_name, CASE WHEN n <> 19 THEN 'malformed'
                             WHEN NOT texts OR list_bool_or([v IS NULL OR isnan(v) FOR v IN x]) THEN 'incomplete'
                             WHEN NOT (x[3] > 10 AND x[3] < 60) THEN 'implausible' ELSE 'loaded' END AS outcome FROM v)
SELECT file_name, COUNT(outcome) AS data_lines, COUNT(*) FILTER (WHERE outcome = 'loaded') AS loaded,
       COUNT(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       COUNT(*) FILTER (WHERE outcome = 'incomplete') AS incomplete,
       COUNT(*) FILTER (WHERE outcome = 'implausible') AS implausible
FROM (SELECT DISTINCT file_name FROM survey_csv_lines) LEFT JOIN o USING (file_name) GROUP BY file_name"""


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every uploaded line under the fixed 19-field schema, keeping its origin."""
    return parse_upload_lines(read_table(spark, tables_dir, "survey_csv_lines"))


def read_upload_folder(spark: SparkSession, folder: str, infer: bool = False) -> DataFrame:
    """Read a folder of uploaded CSV files (header line; declared or inferred types)."""
    return to_table_names(read_csv_files(spark, folder, infer=infer))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its typed answers and its ``outcome``: loaded, or the first reason against it."""
    parsed = data_lines(lines).select(*ORIGIN, "line", field_count().alias("fields"), *parsed_answers())
    outcome = (F.when(F.col("fields") != len(ANSWERS), "malformed").when(~is_complete(parsed), "incomplete")
               .when((F.col("bmi") > BMI_LOW) & (F.col("bmi") < BMI_HIGH), LOADED).otherwise("implausible"))
    return parsed.withColumn("outcome", outcome).drop("fields")


@dataclass
class UploadTables:
    """Names of the two tables, and the folder that holds their files."""

    cleaned: str
    quarantine: str
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> UploadTables:
        """The tables that belong to a tables folder."""
        cleaned = warehouse_name("cleaned_uploads", tables_dir)
        return cls(cleaned, warehouse_name("quarantined_uploads", tables_dir), job_dir(spark, f"tables/{cleaned}"))

    def append_new(self, rows: DataFrame, table: str) -> None:
        """Append the lines that ``table`` does not hold yet."""
        location = f"{self.folder}/{table}"
        ensure_table(rows.sparkSession, table, rows.schema, location)
        held = rows.sparkSession.table(table).select(ORIGIN)
        append_rows(materialize(rows.join(held, ORIGIN, "left_anti")), table, location)


def load_lines(lines: DataFrame, tables: UploadTables) -> DataFrame:
    """Load upload lines into the two tables and return the number of lines per file and outcome."""
    judged = materialize(judged_lines(lines))
    loaded = F.col("outcome") == LOADED
    tables.append_new(judged.where(loaded).select(*ORIGIN, *ANSWERS, bmi_age_ratio().alias("bmi_age_ratio")), tables.cleaned)
    tables.append_new(judged.where(~loaded).select(*ORIGIN, "line", "outcome"), tables.quarantine)
    outcomes = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        *(count_if(F.col("outcome") == outcome).alias(outcome) for outcome in [LOADED, *REJECTIONS]))
    return lines.select("file_name").distinct().join(outcomes, "file_name", "left").fillna(0)


def load_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all uploaded lines once; counts per file of what became of them."""
    return load_lines(read_table(spark, tables_dir, "survey_csv_lines"), UploadTables.of(spark, tables_dir))
