"""True risk from the forest's score, which balanced training inflates."""

from __future__ import annotations

import uuid

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators import models, sampling
from cardioscope.operators.encoding import with_label
from cardioscope.plans import serving, training
from cardioscope.schema import LABEL
from cardioscope.session import VersionList, materialize


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel:
    """The mapping of ``p_yes`` that never falls and has the smallest squared error against ``label``.

    Rows of equal score are one point with their number as weight.
    """
    points = scored.groupBy("p_yes").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="p_yes", labelCol="label", weightCol="weight").fit(points)


def with_risk(scored: DataFrame, mapping: IsotonicRegressionModel) -> DataFrame:
    """``scored`` with ``risk``, the calibrated ``p_yes``."""
    return mapping.setPredictionCol("risk").transform(scored)


def load_calibration(spark: SparkSession, model_path: str) -> IsotonicRegressionModel:
    """The mapping saved last beside a pair of models."""
    version = VersionList(spark, f"{model_path}/calibrations").current()
    return IsotonicRegressionModel.load(f"{model_path}/{version}")


def calibrate_risk(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Score and true risk of the unbalanced hold-out records; the mapping is saved beside the models in use."""
    folder = model_folder or serving.default_folder(spark, tables_dir)
    serving.train_if_empty(spark, tables_dir, folder)
    labelled = training.cleaned_records(spark, tables_dir).where(F.col(LABEL).isin("Yes", "No"))
    held_out = sampling.train_test_split(labelled, training.SEED).where("split = 'test'").dropDuplicates(["record_id"])
    preparation, forest = serving.load_published(spark, folder)
    scored = materialize(models.score(forest, preparation.transform(with_label(held_out))).select("record_id", "label", "p_yes"))
    mapping = fit_calibration(scored)
    model_path, version = f"{folder}/{serving.version_in_use(spark, folder)}", f"calibration-{uuid.uuid4().hex}"
    mapping.save(f"{model_path}/{version}")
    VersionList(spark, f"{model_path}/calibrations").publish(version)
    return with_risk(scored, mapping)
