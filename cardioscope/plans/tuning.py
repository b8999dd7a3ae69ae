"""Choice of the forest's depth and number of trees by cross-validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.functions.buckets import key_position
from cardioscope.operators import evaluation, models
from cardioscope.operators.encoding import SCALED, with_label
from cardioscope.operators.summaries import ranked
from cardioscope.plans import serving, training
from cardioscope.schema import FEATURE_SLOTS, LABEL
from cardioscope.session import checkpoint_rows, job_dir, materialize, warehouse_name

FOLDS = 3
FITS_AT_ONCE = 2
#: (maximum depth, trees) of the forests compared.
SETTINGS = [(depth, trees) for depth in (3, 5, 8) for trees in (20, 100)]


def score_fold(labelled: DataFrame, fold: int, settings: list[tuple[int, int]], seed: int) -> DataFrame:
    """(fold, max_depth, trees, label, p_yes) of one fold's rows under forests fitted to the other folds.

    Balancing and preparation see the other folds only and are done once for all
    settings.  The fold itself is scored as it is, with all its 'No' rows.
    """
    own = F.col("fold") == fold
    training_set = training.balanced_training_set(labelled.where(~own), seed)
    held_out = checkpoint_rows(training_set.preparation.transform(with_label(labelled.where(own))).select("label", SCALED))

    def scored(setting: tuple[int, int]) -> DataFrame:
        depth, trees = setting
        forest = models.fit_forest(training_set.rows, seed=seed, trees=trees, depth=depth)
        return models.score(forest, held_out).select(
            F.lit(fold).alias("fold"), F.lit(depth).alias("max_depth"), F.lit(trees).alias("trees"), "label", "p_yes")

    # One fit's tasks fill the pauses of the other; more at a time would only compete for memory.
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(scored, settings))


def compare_settings(cleaned: DataFrame, settings: list[tuple[int, int]] = SETTINGS, folds: int = FOLDS,
                     seed: int = training.SEED) -> DataFrame:
    """(max_depth, trees, mean_auc, min_auc, max_auc, rank) over ``folds`` folds decided by record id."""
    inputs = ["record_id", LABEL, *(name for name, _ in FEATURE_SLOTS)]
    fold = F.floor(key_position("record_id", seed, "fold") * folds).cast("int").alias("fold")
    labelled = materialize(cleaned.where(F.col(LABEL).isin("Yes", "No")).select(*inputs, fold))
    scored = reduce(DataFrame.unionByName, [score_fold(labelled, k, settings, seed) for k in range(folds)])
    auc = evaluation.roc_auc(scored, score="p_yes", groups=["fold", "max_depth", "trees"])
    compared = auc.groupBy("max_depth", "trees").agg(
        F.avg("auc").alias("mean_auc"), F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"))
    # A mean may leave the range of its values by a rounding error.
    mean = F.least(F.greatest("mean_auc", "min_auc"), "max_auc")
    return materialize(ranked(compared.withColumn("mean_auc", mean), [F.desc("mean_auc"), F.asc("trees"), F.asc("max_depth")]))


def tune_forest(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Compare the forest's settings and publish the best, fitted to all rows, to the model folder."""
    cleaned = training.cleaned_records(spark, tables_dir)
    compared = compare_settings(cleaned)
    best = compared.orderBy("rank").first()
    everything = training.balanced_training_set(cleaned)
    forest = models.fit_forest(everything.rows, seed=training.SEED, trees=best.trees, depth=best.max_depth)
    folder = model_folder or job_dir(spark, warehouse_name("tuned_models", tables_dir))
    serving.publish_models(everything.preparation, forest, folder)
    return compared
