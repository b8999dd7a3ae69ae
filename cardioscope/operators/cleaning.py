"""Record cleaning: completeness, plausible BMI, label selection, derived ratio."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.columns import bmi_age_ratio, is_present
from cardioscope.schema import ANSWER_FIELDS, LABEL

BMI_LOW = 10.0
BMI_HIGH = 60.0


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows where every tested answer is present.

    Null is missing everywhere and NaN is missing in numeric answers; empty or
    odd strings count as present.  Only the tested columns are read, so the
    null checks reach the Parquet scan as pushed filters.
    """
    return df.where(is_complete(df, columns))


def is_complete(df: DataFrame, columns: list[str] | None = None) -> F.Column:
    """True when every tested answer of a row is present."""
    numeric = {c: n for _, c, n in ANSWER_FIELDS}
    tested = columns if columns is not None else [c for _, c, _ in ANSWER_FIELDS]
    types = dict(df.dtypes)
    conds = [
        is_present(c, numeric.get(c, types.get(c) in ("double", "float")))
        for c in tested
    ]
    return reduce(lambda a, b: a & b, conds)


def bmi_in_range(df: DataFrame, low: float = BMI_LOW, high: float = BMI_HIGH,
                 column: str = "bmi") -> DataFrame:
    """Keep rows with low < BMI < high (both bounds exclusive; null and NaN fail)."""
    c = F.col(column)
    return df.where((c > F.lit(low)) & (c < F.lit(high)) & ~F.isnan(c))


def class_filter(df: DataFrame, value: str = "Yes", column: str = LABEL) -> DataFrame:
    """Rows whose label equals ``value`` exactly (case, spaces and Unicode matter)."""
    return df.where(F.col(column) == F.lit(value))


def with_bmi_age_ratio(df: DataFrame, name: str = "bmi_age_ratio") -> DataFrame:
    """Add BMI divided by the age-band midpoint."""
    return df.withColumn(name, bmi_age_ratio("bmi", "age_category"))


def clean_records(df: DataFrame, with_ratio: bool = True) -> DataFrame:
    """Complete answers, plausible BMI and (by default) the BMI-to-age ratio."""
    out = bmi_in_range(drop_incomplete(df))
    return with_bmi_age_ratio(out) if with_ratio else out
