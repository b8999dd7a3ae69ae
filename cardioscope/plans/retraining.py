"""Keeping the model up to date: drift of the live stream, one table for retraining, promotion of better models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators import evaluation, models
from cardioscope.operators.cleaning import clean_records
from cardioscope.operators.drift import answer_distances
from cardioscope.operators.encoding import with_label
from cardioscope.operators.unifying import latest_versions, unknown_answers, with_standard_answers
from cardioscope.plans import serving, streams, training
from cardioscope.schema import ANSWERS, LABEL
from cardioscope.session import job_dir, materialize, table_path, warehouse_name
from cardioscope.sources.records import read_survey_records

#: Live records that arrived in this time before the newest one test a new model.
TEST_DAYS = 14


def answer_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shares and distance between history and live stream for every answer."""
    live = streams.caught_up_table(spark, tables_dir).arrivals()
    return answer_distances(read_survey_records(spark, tables_dir), live).withColumnsRenamed(
        {"first_missing": "history_missing", "second_missing": "live_missing"})


@dataclass
class UnifiedRecords:
    """One row per record, and the text answers that were set to null for want of a standard spelling.

    ``folder`` holds the rows as the survey history of a tables folder of its own,
    so every training job runs on them.
    """

    rows: DataFrame
    unknown: DataFrame
    folder: str


def unify(live: DataFrame, folder: str) -> UnifiedRecords:
    """Merge the rows of a live table and write them to ``folder``."""
    latest = materialize(latest_versions(live, ["arrived_at", "partition", "offset"]))
    path = table_path(folder, "survey_records")
    with_standard_answers(latest).select("record_id", "source", "arrived_at", *ANSWERS).write.mode("overwrite").parquet(path)
    return UnifiedRecords(live.sparkSession.read.parquet(path), unknown_answers(latest), folder)


def unified(spark: SparkSession, tables_dir: str) -> UnifiedRecords:
    return unify(streams.caught_up_table(spark, tables_dir).read(), job_dir(spark, "unified", fresh=True))


def unify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History and live stream as one table: each record once, text answers in standard spelling."""
    return unified(spark, tables_dir).rows


def newest_live_records(rows: DataFrame, history: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Stream records that the history lacks and that arrived in the last ``days`` of all ``rows``."""
    arrived = F.unix_micros("arrived_at")
    newest = rows.agg(F.max(arrived)).first()[0] or 0
    recent = rows.where((F.col("source") == "stream") & (arrived > newest - days * 86_400_000_000))
    return recent.join(history.select("record_id"), "record_id", "left_anti")


def compare_and_promote(rows: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Fit a model to all but the newest live records; publish it to ``folder`` if it beats the model in use on these."""
    spark = rows.sparkSession
    labelled = materialize(clean_records(rows).where(F.col(LABEL).isin("Yes", "No")))
    test = materialize(newest_live_records(labelled, history))
    candidate = training.balanced_training_set(labelled.join(test.select("record_id"), "record_id", "left_anti"))
    pairs = {"current": serving.load_published(spark, folder),
             "candidate": (candidate.preparation, models.fit_forest(candidate.rows, seed=training.SEED))}
    scored = None
    for name, (preparation, forest) in pairs.items():
        own = models.score(forest, preparation.transform(with_label(test))).select(
            F.lit(name).alias("model"), "label", "p_yes", "prediction")
        scored = own if scored is None else scored.unionByName(own)
    counts = evaluation.confusion_counts(scored, groups=["model"])
    quality = (spark.createDataFrame([(name,) for name in pairs], "model string").join(counts, "model", "left")
               .join(evaluation.roc_auc(scored, score="p_yes", groups=["model"]), "model", "left")
               .select("model", F.coalesce(F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp"), F.lit(0)).alias("n"),
                       "auc", *evaluation.binary_prf_cols()))
    quality = materialize(quality)
    auc = {row.model: row.auc for row in quality.collect()}
    better = auc["candidate"] is not None and auc["candidate"] > auc["current"]
    if better:
        serving.publish_models(*pairs["candidate"], folder)
    return quality.withColumn("in_use", F.col("model") == ("candidate" if better else "current"))


def retrain_and_promote(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Retrain on history plus live records; quality of the new and the current model, and which is in use now."""
    folder = model_folder or job_dir(spark, warehouse_name("promoted_models", tables_dir))
    serving.train_if_empty(spark, tables_dir, folder)
    return compare_and_promote(unified(spark, tables_dir).rows, read_survey_records(spark, tables_dir), folder)
