"""How far two sets of records differ, answer by answer.

Both sets are reduced to counts of distinct values in one pass.  Shares are
compared as whole numbers (each count times the other side's total), so the
distances are exact and do not depend on which side comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.columns import usable
from cardioscope.operators.running_sums import running_sums
from cardioscope.schema import ANSWER_FIELDS
from cardioscope.session import materialize

#: Texts that producers write for a missing answer.
MISSING_TEXTS = ["NaN", '"NaN"']


def value_counts(first: DataFrame, second: DataFrame) -> DataFrame:
    """(answer, text, number, first, second): rows of each side per distinct value; both null if missing."""
    def side(rows: DataFrame, own: int) -> DataFrame:
        cells = [F.struct(F.lit(name).alias("answer"),
                          (F.lit(None).cast("string") if numeric else F.when(~F.col(name).isin(MISSING_TEXTS), F.col(name))).alias("text"),
                          (usable(name) if numeric else F.lit(None).cast("double")).alias("number"))
                 for _, name, numeric in ANSWER_FIELDS]
        return (rows.select(F.inline(F.array(*cells))).groupBy("answer", "text", "number").agg(F.count(F.lit(1)).alias("n"))
                .select("answer", "text", "number", *(F.when(F.lit(own == k), F.col("n")).otherwise(0).alias(name)
                                                      for k, name in enumerate(("first", "second")))))

    return (side(first, 0).unionByName(side(second, 1)).groupBy("answer", "text", "number")
            .agg(F.sum("first").alias("first"), F.sum("second").alias("second")))


def answer_distances(first: DataFrame, second: DataFrame) -> DataFrame:
    """(answer, first_missing, second_missing, distance) for each of the 19 answers.

    The distance of texts is half the sum of the differences between the shares of
    every value; that of numbers is the largest difference between the shares of
    values up to any number.
    """
    counts = materialize(value_counts(first, second))
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("answer").agg(*(
        total for side in ("first", "second")
        for total in (F.sum(side).alias(f"{side}_rows"), F.sum(F.when(present, F.col(side)).otherwise(0)).alias(f"{side}_present"))))
    known = counts.where(present).join(totals, "answer")

    def gap(one: str, other: str) -> F.Column:
        """Difference of two shares, times both sides' totals."""
        total_one, total_other = (F.col(f"{side}_present").cast("decimal(19,0)") for side in ("first", "second"))
        return F.abs(F.col(one).cast("decimal(19,0)") * total_other - F.col(other).cast("decimal(19,0)") * total_one)

    texts = known.where("text is not null").groupBy("answer").agg((F.sum(gap("first", "second")).cast("double") / 2).alias("gap"))
    summed = running_sums(known.where("number is not null"), ["answer"], "number", ["first", "second"])
    numbers = summed.groupBy("answer").agg(F.max(gap("first_upto", "second_upto")).cast("double").alias("gap"))
    answers = first.sparkSession.range(1).select(F.explode(F.array(*(F.lit(name) for _, name, _ in ANSWER_FIELDS))).alias("answer"))

    def missing(side: str) -> F.Column:
        return F.try_divide(F.col(f"{side}_rows") - F.col(f"{side}_present"), F.col(f"{side}_rows")).alias(f"{side}_missing")

    both = F.col("first_present").cast("double") * F.col("second_present").cast("double")
    return (answers.join(totals, "answer", "left").join(texts.unionByName(numbers), "answer", "left")
            .select("answer", missing("first"), missing("second"), F.try_divide("gap", both).alias("distance")))
