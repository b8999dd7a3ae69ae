"""Seeded, repeatable sampling, class balancing and splitting by record id.

Every decision is a function of the record id and the seed only (see
``functions.buckets``), so copies of a record travel together, and results do
not depend on partitioning or file order.  Frames without an id column fall
back to Spark's seeded ``sample`` / ``randomSplit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.buckets import sample_position, split_position
from cardioscope.schema import LABEL

TEST_FROM = 0.8           # the last 20% of positions: test
VALIDATION_FROM = 0.72    # the 8% before them: validation (10% of the rest)


def fraction_sample(df: DataFrame, fraction: float = 0.1, seed: int = 42,
                    key: str = "record_id") -> DataFrame:
    """Keep each key with probability ``fraction``; the size is approximate."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    if key not in df.columns:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(sample_position(key, seed) < F.lit(float(fraction)))


def class_sizes(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(number of 'Yes' rows, number of 'No' rows) in one aggregation."""
    row = df.agg(
        F.sum(F.when(F.col(label) == "Yes", 1).otherwise(0)).alias("y"),
        F.sum(F.when(F.col(label) == "No", 1).otherwise(0)).alias("n"),
    ).collect()[0]
    return int(row["y"] or 0), int(row["n"] or 0)


def balance_classes(df: DataFrame, seed: int = 42, key: str = "record_id",
                    label: str = LABEL) -> DataFrame:
    """Every 'Yes' row plus each 'No' row with probability Y / N; others vanish.

    Fails clearly when there are no 'No' rows
    or when 'Yes' outnumbers 'No'.
    """
    return keep_balanced(df, *class_sizes(df, label), seed, key, label)


def keep_balanced(df: DataFrame, yes: int, no: int, seed: int = 42, key: str = "record_id",
                  label: str = LABEL) -> DataFrame:
    """``balance_classes`` for known numbers of 'Yes' and 'No' rows."""
    if no == 0:
        raise ValueError("cannot balance: no 'No' rows")
    if yes > no:
        raise ValueError(f"cannot balance: 'Yes' rows ({yes}) outnumber 'No' rows ({no})")
    if key not in df.columns:
        return df.where(F.col(label) == "Yes").unionByName(
            df.where(F.col(label) == "No").sample(False, yes / no, seed))
    keep_no = (F.col(label) == "No") & (sample_position(key, seed) < F.lit(yes / no))
    return df.where((F.col(label) == "Yes") | keep_no)


def split_column(key: str = "record_id", seed: int = 42, validation: bool = False) -> F.Column:
    """'test' for about 20% of keys; with ``validation``, 'validation' for 10% of
    the rest; 'train' otherwise.  The test keys are the same either way."""
    position = split_position(key, seed)
    out = F.when(position >= F.lit(TEST_FROM), F.lit("test"))
    if validation:
        out = out.when(position >= F.lit(VALIDATION_FROM), F.lit("validation"))
    return out.otherwise(F.lit("train"))


def train_test_split(df: DataFrame, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Add ``split`` ('train' or 'test', about 80/20, not stratified)."""
    return df.withColumn("split", split_column(key, seed))


def validation_split(df: DataFrame, seed: int = 42, key: str = "record_id") -> DataFrame:
    """Add ``split`` ('train', 'validation' or 'test', about 72/8/20)."""
    return df.withColumn("split", split_column(key, seed, validation=True))
