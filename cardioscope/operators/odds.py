"""Odds ratios of yes/no risk factors, crude and with age taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.columns import age_midpoint, count_if
from cardioscope.schema import LABEL

FACTORS = ["smoking_history", "exercise", "skin_cancer", "other_cancer", "depression", "diabetes", "arthritis"]


def factor_odds(records: DataFrame, factors: list[str] = FACTORS, label: str = LABEL,
                stratum: F.Column | None = None) -> DataFrame:
    """(factor, n, crude_odds_ratio, adjusted_odds_ratio) over rows that answer a factor and the label with Yes or No.

    The adjusted ratio pools the ratios within groups of equal ``stratum`` (the age
    midpoint by default) by the weights of Mantel and Haenszel, so a factor that merely
    comes with age is not credited with the risk of age.  One pass reads the records
    for all factors.  A zero denominator gives null.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("factor"), F.col(name).alias("answer")) for name in factors))
    answered = (records.where(F.col(label).isin("Yes", "No"))
                .select((age_midpoint() if stratum is None else stratum).alias("stratum"),
                        (F.col(label) == "Yes").alias("ill"), F.inline(cells)))
    exposed, ill = F.col("answer") == "Yes", F.col("ill")
    strata = (answered.where(F.col("answer").isin("Yes", "No")).groupBy("factor", "stratum")
              .agg(count_if(exposed & ill).alias("a"), count_if(exposed & ~ill).alias("b"),
                   count_if(~exposed & ill).alias("c"), count_if(~exposed & ~ill).alias("d")))
    a, b, c, d = (F.col(name).cast("double") for name in "abcd")
    t = a + b + c + d
    ratios = strata.groupBy("factor").agg(
        F.sum(t).cast("long").alias("n"),
        F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
        F.try_divide(F.sum(a * d / t), F.sum(b * c / t)).alias("adjusted_odds_ratio"))
    listed = records.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, factors))).alias("factor"))
    return listed.join(ratios, "factor", "left").select(
        "factor", F.coalesce("n", F.lit(0)).alias("n"), "crude_odds_ratio", "adjusted_odds_ratio")
