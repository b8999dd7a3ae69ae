"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["survey_records", "record_messages", "survey_csv_lines", "cohort_filters"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6) + 0.0)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        return ("ts", ts.isoformat())
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is pd.NA or v is pd.NaT:
        return ("null",)
    return ("str", str(v))


def _scalar(v):
    if isinstance(v, pd.Timestamp):
        return v
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(_scalar(v)) for v in rec)
           for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    pdf = pd.DataFrame(rows, columns=df.columns, dtype=object)
    return pdf


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    expected = duckdb_result(tables_dir, sql)
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(expected, list(got.columns))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:2]}"
