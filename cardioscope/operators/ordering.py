"""Top-n previews: first rows by key and latest rows by arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATEST_COLUMNS = ["record_id", "arrived_at", "bmi", "alcohol_consumption",
                  "heart_disease", "general_health", "sex"]


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """First n rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most n rows per partition; the rank is numbered on those n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def head_rows(df: DataFrame, n: int = 20, key: str = "record_id") -> DataFrame:
    """The first n rows by key, all columns kept, plus their rank."""
    return top_n(df, [F.col(key).asc()], n)


def latest_rows(df: DataFrame, n: int = 50, columns: list[str] | None = None) -> DataFrame:
    """The n most recently arrived rows (ties by record id, newest first)."""
    columns = columns or LATEST_COLUMNS
    order = [F.col("arrived_at").desc(), F.col("record_id").desc()]
    return top_n(df.select(*columns), order, n).select("rank", *columns)
