"""Models in use: published to a folder by training jobs, loaded from it by scoring jobs.

A model folder holds every published pair of preparation and forest in a folder
of its own, and a small list that says which pair came last.  The list grows by
one row once a pair is complete, so a reader never sees half a pair, and a
failed training job changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from cardioscope.operators.encoding import Preparation
from cardioscope.plans import training
from cardioscope.session import VersionList, job_dir, warehouse_name


def _versions(spark: SparkSession, folder: str) -> VersionList:
    return VersionList(spark, f"{folder}/published")


def publish_models(preparation: Preparation, forest, folder: str) -> str:
    """Save a pair of models under ``folder`` and put it into use; returns its version."""
    version = uuid.uuid4().hex
    training.save_models(preparation, forest, f"{folder}/{version}")
    _versions(preparation.codes.sparkSession, folder).publish(version)
    return version


def version_in_use(spark: SparkSession, folder: str) -> str | None:
    """The pair that was published last; none if the folder has none."""
    return _versions(spark, folder).current()


def train_if_empty(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Train on the history and publish the models, unless ``folder`` has some."""
    if version_in_use(spark, folder) is None:
        preparation, forest = training.fit_forest_on_history(spark, tables_dir)
        publish_models(preparation, forest, folder)


def load_published(spark: SparkSession, folder: str) -> tuple[Preparation, RandomForestClassificationModel]:
    version = version_in_use(spark, folder)
    if version is None:
        raise ValueError(f"no models published in {folder}; run train_if_empty first")
    return training.load_models(spark, f"{folder}/{version}")


def default_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the models for a tables folder are kept unless a job is told otherwise."""
    return job_dir(spark, warehouse_name("served_models", tables_dir))


def served_models(spark: SparkSession, tables_dir: str,
                  folder: str | None = None) -> tuple[Preparation, RandomForestClassificationModel]:
    """The models in use for a tables folder, from the shared folder by default; trained once if there are none."""
    folder = folder or default_folder(spark, tables_dir)
    train_if_empty(spark, tables_dir, folder)
    return load_published(spark, folder)
