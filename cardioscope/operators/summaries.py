"""Exploration and dashboard summaries of survey records.

Every summary is one or two aggregations with map-side partial aggregation;
rankings are computed over the aggregated rows, never over raw records.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardioscope.functions.columns import count_if, usable
from cardioscope.session import materialize
from cardioscope.schema import AGE, BMI, CONSUMPTION, CORRELATION_VARIABLES, FACETS, LABEL

QUARTILES = [0.25, 0.5, 0.75]
WHISKER_REACH = 1.5


def overview(df: DataFrame, value: str = BMI) -> DataFrame:
    """Row count and mean, minimum and maximum of a measure (NaN ignored)."""
    v = usable(value)
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(v).alias(f"avg_{value}"),
        F.min(v).alias(f"min_{value}"),
        F.max(v).alias(f"max_{value}"),
    )


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per exact label text; null is a group of its own."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def mean_by_class(df: DataFrame, label: str = LABEL, value: str = BMI) -> DataFrame:
    """Mean of a measure per exact label text, NaN and null ignored."""
    return df.groupBy(label).agg(F.avg(usable(value)).alias(f"avg_{value}"))


def ranked(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order`` over an already aggregated table."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pair_counts(df: DataFrame, first: str = AGE, second: str = LABEL,
                nulls_first: bool = True) -> DataFrame:
    """Rows per occurring (first, second) pair with a rank in code-point order."""
    counted = df.groupBy(first, second).agg(F.count(F.lit(1)).alias("n"))
    if nulls_first:
        order = [F.col(first).asc_nulls_first(), F.col(second).asc_nulls_first()]
    else:
        order = [F.col(first).asc_nulls_last(), F.col(second).asc_nulls_last()]
    return ranked(counted, order).select(first, second, "n", "rank")


def category_frequency(df: DataFrame, column: str = AGE) -> DataFrame:
    """Rows per exact category text, ranked in code-point order, null last."""
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return ranked(counted, [F.col(column).asc_nulls_last()]).select(column, "n", "rank")


def box_summary(df: DataFrame, keys: list[str], value: str = BMI) -> DataFrame:
    """Box-plot figures of a measure per group of non-null keys.

    Quartiles sit at zero-based position p(n-1) of the ascending values with
    linear interpolation; whiskers are the furthest values within 1.5 IQR of
    the box and outliers are the values beyond.  Values are first reduced to
    (group, value, count) and that table is checkpointed, so the raw rows
    are scanned once; the exact percentile works on distinct values with
    their counts and the whisker pass reads the reduced table.
    """
    v = usable(value)
    cond = v.isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    value_counts = (
        df.where(cond)
        .select(*keys, v.alias("v"))
        .groupBy(*keys, "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return box_from_counts(value_counts, keys)


def box_from_counts(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Box-plot figures from (keys, v, c): distinct values and their counts."""
    counts = materialize(value_counts)
    stats = counts.groupBy(*keys).agg(
        F.sum("c").cast("long").alias("n"),
        F.percentile(F.col("v"), F.array(*[F.lit(p) for p in QUARTILES]), F.col("c")).alias("q"),
    ).select(
        *keys, "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    fences = stats.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(WHISKER_REACH) * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + F.lit(WHISKER_REACH) * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    joined = counts.join(fences, keys)
    return joined.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi")), F.col("c"))
              .otherwise(F.lit(0))).cast("long").alias("n_outliers"),
    )


def approx_quartiles(df: DataFrame, keys: list[str], value: str = BMI,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per group with an exact count, in one pass.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded by
    ``accuracy`` whatever the number of distinct values.
    """
    v = usable(value)
    cond = v.isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    q = F.percentile_approx(v, F.array(*[F.lit(p) for p in QUARTILES]), accuracy)
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3"))
    )


def correlation_matrix(df: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair, pairwise-complete rows only.

    Each row is unpacked into one (pair, x, y) row per unordered pair where
    both values are usable, and a single grouped aggregation over the pair
    key (map-side partial aggregation, a handful of groups) gives
    covariance and deviations.  Undefined cells (fewer than two rows, or a
    constant variable) are null.
    """
    variables = variables or CORRELATION_VARIABLES
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 usable(variables[i]).alias("x"), usable(variables[j]).alias("y"))
        for i, j in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    r = F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y"))
    # least/greatest skip nulls, so clamp only defined values; the diagonal is 1 where defined.
    cell = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(
        F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
    per_pair = long.groupBy("i", "j").agg(cell.alias("corr"))
    cells = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(variables[i]).alias("var_x"),
                 F.lit(variables[j]).alias("var_y"))
        for i in range(len(variables)) for j in range(len(variables))
    ])
    grid = per_pair.sparkSession.range(1).select(F.inline(cells))
    keyed = grid.withColumns({"a": F.least("i", "j"), "b": F.greatest("i", "j")})
    return keyed.join(per_pair.withColumnsRenamed({"i": "a", "j": "b"}), ["a", "b"], "left").select(
        "var_x", "var_y", F.col("corr").cast("double").alias("corr"))


def class_share(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share of each non-null label, ranked by count then label."""
    counted = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return ranked(
        counted.withColumn("share", F.col("n") / total),
        [F.col("n").desc(), F.col(label).asc()],
    ).select(label, "n", "share", "rank")


def risk_profile_aggs(present: list[str]) -> list:
    """Aggregates of the risk profile: n, percent smokers and exercisers, means.

    Measures whose column is not ``present`` are left out.
    """
    n = F.count(F.lit(1))
    flags = [("smoking_history", "smoking_pct"), ("exercise", "exercise_pct")]
    return [
        n.alias("n"),
        *[(F.lit(100.0) * count_if(F.col(c) == F.lit("Yes")) / n).alias(name) for c, name in flags if c in present],
        *[F.avg(usable(c)).alias(f"avg_{short}") for c, short in CONSUMPTION if c in present],
    ]


# Additive measures of a group of records, from which class shares and risk
# profiles of any union of groups follow by summing.
ADDITIVE_MEASURES = ["n", "smoking_yes", "exercise_yes"] + [
    f"{short}_{kind}" for _, short in CONSUMPTION for kind in ("sum", "count")]


def additive_measures(smokes: F.Column | None = None, exercises: F.Column | None = None) -> list:
    """Row count, 'Yes' counts of smoking and exercise, and sums and counts of
    the usable consumption values (named as in ``ADDITIVE_MEASURES``)."""
    smokes = smokes if smokes is not None else F.col("smoking_history") == F.lit("Yes")
    exercises = exercises if exercises is not None else F.col("exercise") == F.lit("Yes")
    out = [
        F.count(F.lit(1)).alias("n"),
        count_if(smokes).alias("smoking_yes"),
        count_if(exercises).alias("exercise_yes"),
    ]
    for column, short in CONSUMPTION:
        out += [F.sum(usable(column)).alias(f"{short}_sum"),
                F.count(usable(column)).alias(f"{short}_count")]
    return out


def share_of_measures(measures: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """``class_share`` from additive measures per label, for each group of ``by``."""
    by = by or []
    own = Window.partitionBy(*by)
    rank = F.row_number().over(own.orderBy(F.col("n").desc(), F.col(label).asc())).cast("int")
    return measures.where(F.col(label).isNotNull()).select(
        *by, label, "n", (F.col("n") / F.sum("n").over(own)).alias("share"), rank.alias("rank"))


def profile_of_measures(measures: DataFrame, label: str = LABEL, by: list[str] | None = None) -> DataFrame:
    """``risk_profile`` from additive measures per label, for each group of ``by``."""
    return measures.where(F.col(label).isNotNull()).select(
        *(by or []), label, "n",
        (F.lit(100.0) * F.col("smoking_yes") / F.col("n")).alias("smoking_pct"),
        (F.lit(100.0) * F.col("exercise_yes") / F.col("n")).alias("exercise_pct"),
        *[F.try_divide(F.col(f"{s}_sum"), F.col(f"{s}_count")).alias(f"avg_{s}") for _, s in CONSUMPTION])


def risk_profile(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Per non-null label: n, percent smokers and exercisers, mean consumption.

    Null or odd flags stay in the denominator; means skip null and NaN.  A
    table without some of these columns gets no figures for them.
    """
    return df.where(F.col(label).isNotNull()).groupBy(label).agg(*risk_profile_aggs(df.columns))


def facet_values(df: DataFrame, facets: list[str] | None = None) -> DataFrame:
    """Distinct (facet, value) pairs present, null once per facet when present."""
    facets = facets or FACETS
    return (
        df.select(*facets)
        .unpivot([], facets, "facet", "value")
        .distinct()
    )
