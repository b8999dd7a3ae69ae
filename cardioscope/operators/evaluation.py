"""Evaluation of scored records: thresholds, confusion counts and metrics.

All metrics take a table of (label, score, prediction) rows and return
one-row DataFrames (or one row per group).  The confusion counts come from a
single aggregation; the exact ROC AUC uses running sums over distinct scores,
so no step holds all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.functions.columns import count_if, safe_ratio, utc_week
from cardioscope.operators.running_sums import running_sums

THRESHOLD = 0.5
CLIP = 1e-7


def threshold(score: str | F.Column = "score", at: float = THRESHOLD, dtype: str = "int") -> F.Column:
    """1 when the score is strictly above ``at``, else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > F.lit(at), F.lit(1)).otherwise(F.lit(0)).cast(dtype)


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     groups: list[str] | None = None) -> DataFrame:
    """tn, fp, fn, tp (per group) in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    aggs = [
        count_if((y == 0) & (p == 0)).alias("tn"), count_if((y == 0) & (p == 1)).alias("fp"),
        count_if((y == 1) & (p == 0)).alias("fn"), count_if((y == 1) & (p == 1)).alias("tp"),
    ]
    return df.groupBy(*(groups or [])).agg(*aggs)


def _total():
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def accuracy_col() -> F.Column:
    return F.try_divide((F.col("tn") + F.col("tp")).cast("double"), _total().cast("double"))


def binary_prf_cols() -> list[F.Column]:
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def weighted_prf_cols() -> list[F.Column]:
    """Per-class precision, recall, F1 averaged by true class size."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = _total().cast("double")
    out = {}
    for cls, (hit, pred_other, miss) in {0: (tn, fn, fp), 1: (tp, fp, fn)}.items():
        # hit: predicted c and labelled c; predicted c = hit + pred_other; labelled c = hit + miss
        prec = safe_ratio(hit, hit + pred_other)
        rec = safe_ratio(hit, hit + miss)
        f1 = safe_ratio(F.lit(2.0) * prec * rec, prec + rec)
        weight = F.try_divide((hit + miss).cast("double"), total)
        out[cls] = (prec, rec, f1, weight)
    wp = out[0][3] * out[0][0] + out[1][3] * out[1][0]
    wr = out[0][3] * out[0][1] + out[1][3] * out[1][1]
    wf = out[0][3] * out[0][2] + out[1][3] * out[1][2]
    return [wp.alias("weighted_precision"), wr.alias("weighted_recall"), wf.alias("weighted_f1")]


def roc_auc(df: DataFrame, label: str = "label", score: str = "score",
            groups: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) per group; null when a class is absent.

    AUC = sum over distinct scores s of pos(s) * (neg below s + neg(s) / 2) / (P N).
    """
    groups = groups or []
    # Null scores are dropped by a condition that also needs the counts.  A plain one
    # would move below the scoring, and a model would score every row a second time.
    per_score = df.where(F.col(label).isin(0, 1)).groupBy(
        *groups, F.col(score).cast("double").alias("s")
    ).agg(count_if(F.col(label) == 1).alias("pos"), count_if(F.col(label) == 0).alias("neg")).where(
        F.when(F.col("s").isNotNull(), F.col("pos") + F.col("neg")) > 0)
    neg_below = F.col("neg_upto") - F.col("neg")
    agg = running_sums(per_score, groups, "s", ["neg"]).groupBy(*groups).agg(
        F.sum(F.col("pos") * (neg_below + F.col("neg") / 2.0)).alias("u"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / F.col("P") / F.col("N"))
    return agg.select(*groups, auc.alias("auc"))


def weekly_quality(scored: DataFrame, at: str = "answered_at", answer: str = "heart_disease", score: str = "p_yes",
                   prediction: str = "prediction") -> DataFrame:
    """Quality of predictions against the answers Yes and No, for each week (Monday to Sunday in UTC) of ``at``.

    Rows with any other answer are left out, and so is a week without rows.
    ``auc`` is null in a week that lacks one of the two answers.
    """
    rows = scored.where(F.col(answer).isin("Yes", "No")).select(
        utc_week(at).alias("week"), F.when(F.col(answer) == "Yes", 1).otherwise(0).alias("label"), score, prediction)
    counts = confusion_counts(rows, "label", prediction, ["week"])
    return counts.join(roc_auc(rows, "label", score, ["week"]), "week", "left").select(
        "week", _total().alias("n"), ((F.col("fn") + F.col("tp")) / _total()).alias("yes_share"), "auc",
        accuracy_col().alias("accuracy"), *binary_prf_cols())


def log_loss(df: DataFrame, label: str = "label", score: str = "score",
             groups: list[str] | None = None) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label).cast("double")
    term = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return df.groupBy(*(groups or [])).agg(F.avg(term).alias("log_loss"))


def metrics_table(scored: DataFrame, label: str = "label", score: str = "score",
                  prediction: str = "prediction", groups: list[str] | None = None) -> DataFrame:
    """AUC, accuracy, weighted and positive-class precision/recall/F1 per group.

    Without groups, a constant group key is used so that the AUC and the
    confusion-based metrics meet in an ordinary equi-join.
    """
    keys = list(groups) if groups else ["_all"]
    if not groups:
        scored = scored.withColumn("_all", F.lit(0))
    counts = confusion_counts(scored, label, prediction, keys)
    auc = roc_auc(scored, label, score, keys)
    table = counts.select(*keys, accuracy_col().alias("accuracy"),
                          *weighted_prf_cols(), *binary_prf_cols())
    metric_cols = [c for c in table.columns if c not in keys]
    out = table.join(auc, keys, "left").select(*keys, "auc", *metric_cols)
    return out if groups else out.drop("_all")
