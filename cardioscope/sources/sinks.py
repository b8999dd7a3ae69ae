"""Sinks for cleaned records and prediction reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardioscope.session import path_exists


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet folder with the frame (optionally partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table(df: DataFrame, database: str, table: str, location: str | None = None) -> None:
    """Overwrite ``database.table``; the database must already exist.

    With ``location`` the table's files live there (an external table), so
    the table can be re-created over its own files by a later session.
    """
    spark: SparkSession = df.sparkSession
    if not spark.catalog.databaseExists(database):
        raise ValueError(f"database {database!r} does not exist; create it first")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(f"{database}.{table}")


def ensure_table(spark: SparkSession, table: str, schema: StructType, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Give the Parquet files at ``location`` the name ``table``, now and in later sessions.

    The files may exist before the name does: a catalog that forgets its tables
    with the session finds all rows again.
    """
    if not spark.catalog.tableExists(table):
        partitions = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet{partitions} LOCATION '{location}'")
    if partition_by and path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def append_rows(df: DataFrame, table: str, location: str) -> None:
    """Append to the named table, which is created at ``location`` if it is new."""
    ensure_table(df.sparkSession, table, df.schema, location)
    df.write.insertInto(table)


#: How reports are written and read, so that every text comes back as it was:
#: quotes are doubled, and a missing value differs from the empty text.
REPORT_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
                  "ignoreTrailingWhiteSpace": False}


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with one header line per part file, no index column.

    Values are written exactly as they are: the writer's default trimming of
    leading and trailing spaces is turned off.
    """
    df.write.mode("overwrite").options(**REPORT_OPTIONS).csv(path)
