"""The survey record history and the dashboard's history fallback."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardioscope.schema import RECORD_SCHEMA, REPORT_SCHEMA, WIRE_TO_COLUMN
from cardioscope.session import is_missing_path, table_path
from cardioscope.sources.sinks import REPORT_OPTIONS


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the record history under its declared schema (no inference)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_survey_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "survey_records"))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported prediction report folder (CSV with a header line)."""
    return spark.read.schema(REPORT_SCHEMA).options(**REPORT_OPTIONS, multiLine=True).csv(path)


def report_as_records(report: DataFrame) -> DataFrame:
    """A prediction report with its answers under the names of the record history."""
    return report.withColumnsRenamed(WIRE_TO_COLUMN)


def history_or_records(spark: SparkSession, report_path: str, records: DataFrame) -> DataFrame:
    """Dashboard history: the prediction report when its folder exists, else the records.

    Only a missing folder falls through; an unreadable report raises.  The
    existence check is the reader's own path resolution, which runs when the
    DataFrame is created, so the decision is made up front.
    """
    try:
        return read_report(spark, report_path)
    except AnalysisException as err:
        if is_missing_path(err):
            return records
        raise
