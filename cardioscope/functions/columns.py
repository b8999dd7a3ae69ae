"""Scalar column expressions: age midpoint, BMI ratio, label codes, usability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands tested in this order as substrings of the age category, with the
# midpoint each one stands for; anything else (80+, unknown, null) is 80.
AGE_BAND_MIDPOINTS = [
    ("18-24", 21), ("25-29", 27), ("30-34", 32), ("35-39", 37), ("40-44", 42),
    ("45-49", 47), ("50-54", 52), ("55-59", 57), ("60-64", 62), ("65-69", 67),
    ("70-74", 72), ("75-79", 77),
]
AGE_FALLBACK_MIDPOINT = 80


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_midpoint(age: str | Column = "age_category") -> Column:
    """Midpoint of the first age band found inside the text, else 80 (int)."""
    age = col_of(age)
    expr = None
    for band, mid in AGE_BAND_MIDPOINTS:
        cond = age.contains(band)
        expr = F.when(cond, F.lit(mid)) if expr is None else expr.when(cond, F.lit(mid))
    return expr.otherwise(F.lit(AGE_FALLBACK_MIDPOINT)).cast("int")


def utc_week(at: str) -> Column:
    """The Monday, in UTC, of the week that a timestamp falls into, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(at) / 86_400).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def bmi_age_ratio(bmi: str | Column = "bmi", age: str | Column = "age_category") -> Column:
    """BMI divided by the age midpoint, unrounded."""
    return col_of(bmi).cast("double") / age_midpoint(age).cast("double")


def label_to_binary(label: str | Column = "heart_disease", dtype: str = "int") -> Column:
    """1 for exactly 'Yes', 0 for exactly 'No', null for anything else."""
    label = col_of(label)
    return (
        F.when(label == F.lit("Yes"), F.lit(1))
        .when(label == F.lit("No"), F.lit(0))
        .cast(dtype)
    )


def prediction_to_label(prediction: str | Column = "prediction") -> Column:
    """'Yes' for a prediction of exactly 1.0, 'No' for anything else, null included."""
    p = col_of(prediction)
    return F.when(p == F.lit(1.0), F.lit("Yes")).otherwise(F.lit("No"))


def usable(x: str | Column) -> Column:
    """The value when it is neither null nor NaN, else null."""
    x = col_of(x)
    return F.when(~F.isnan(x), x)


def is_present(c: str, numeric: bool) -> Column:
    """True when an answer is present: not null and, for numbers, not NaN."""
    col = F.col(c)
    return (col.isNotNull() & ~F.isnan(col)) if numeric else col.isNotNull()


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (null counts as false)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
