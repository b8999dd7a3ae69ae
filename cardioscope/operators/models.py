"""Heart-disease classifiers on MLlib: forest, logistic regression, network.

Each fit returns an MLlib model; ``score`` adds the class-1 probability
``p_yes`` and a numeric ``prediction``.  Training frames should be persisted
by the caller, since every estimator passes over them many times.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vector, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators.evaluation import CLIP, threshold
from cardioscope.schema import FEATURE_NAMES

FOREST_TREES = 100
FOREST_DEPTH = 5
FOREST_BINS = 32
LOGISTIC_MAX_ITER = 20
NETWORK_HIDDEN = [64, 32]
NETWORK_ROUNDS = 10
NETWORK_ITERS_PER_ROUND = 3
#: Tasks per core in each of the solver's many passes over the training rows.
NETWORK_TASKS_PER_CORE = 2


def fit_forest(train: DataFrame, features: str = "scaled_features", label: str = "label",
               seed: int = 42, trees: int = FOREST_TREES, depth: int = FOREST_DEPTH):
    """100 trees of depth 5 by default, 32 bins, Gini impurity, bootstrap samples, seeded."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth,
        maxBins=FOREST_BINS, impurity="gini", bootstrap=True, seed=seed,
    ).fit(train)


def fit_logistic(train: DataFrame, features: str = "scaled_features", label: str = "label"):
    """Unpenalised logistic regression with intercept, at most 20 iterations."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=LOGISTIC_MAX_ITER, regParam=0.0,
        elasticNetParam=0.0, fitIntercept=True, threshold=0.5,
    ).fit(train)


def score(model, df: DataFrame, strict_threshold: bool = False) -> DataFrame:
    """Add ``p_yes`` (class-1 probability) and ``prediction`` (0.0 or 1.0).

    With ``strict_threshold`` the prediction is 1.0 exactly when p_yes > 0.5;
    otherwise the model's own prediction is kept.  MLlib's vector output
    columns are dropped.
    """
    # A training summary holds the session, which cannot be sent to executors once it
    # has observed metrics of a job; scoring needs none.
    model = model.copy()
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.apply(None))
    out = model.transform(df)
    out = out.withColumn("p_yes", vector_to_array(F.col("probability"))[1])
    if strict_threshold:
        out = out.withColumn("prediction", threshold("p_yes", dtype="double"))
    return out.drop("rawPrediction", "probability")


def importances(spark: SparkSession, forest, names: list[str] | None = None) -> DataFrame:
    """The forest's impurity-based importances paired with feature names."""
    names = names or FEATURE_NAMES
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(n, float(v)) for n, v in zip(names, values)], "feature string, importance double")


@dataclass
class NetworkFit:
    model: object
    history: list[dict] = field(default_factory=list)


def loss_and_accuracy(scored: DataFrame, label: str = "label", groups: list[str] | None = None) -> DataFrame:
    """Mean clipped cross-entropy and accuracy (p_yes > 0.5 is class 1) per group."""
    p = F.least(F.greatest(F.col("p_yes"), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label)
    return scored.groupBy(*(groups or [])).agg(
        F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))).alias("loss"),
        F.avg(F.when(threshold("p_yes", dtype="double") == y, 1.0).otherwise(0.0)).alias("accuracy"),
    )


def fit_network(train: DataFrame, validation: DataFrame | None = None,
                features: str = "features", label: str = "label", rounds: int = NETWORK_ROUNDS,
                iters_per_round: int = NETWORK_ITERS_PER_ROUND, seed: int = 42,
                n_features: int = 18) -> NetworkFit:
    """Feed-forward network 18-64-32-2 trained in rounds, warm-started each round.

    The network takes raw features.  Sigmoid units saturate at inputs such as a
    height in cm, so the solver works on inputs measured in deviations from
    their mean, and the first layer's weights are turned back into those for raw
    inputs at the end.  Each round runs ``iters_per_round`` solver iterations from the previous
    round's weights; loss and accuracy on the training and validation rows
    are measured in one grouped aggregation per round.  The solver passes over the
    rows more than a hundred times, so they are held in few partitions.
    """
    tasks = NETWORK_TASKS_PER_CORE * train.sparkSession.sparkContext.defaultParallelism
    layers = [n_features, *NETWORK_HIDDEN, 2]
    normalise = StandardScaler(inputCol=features, outputCol="_network_input",
                               withMean=True, withStd=True).fit(train)
    tagged = train.coalesce(tasks).withColumn("_part", F.lit("train"))
    if validation is not None:
        tagged = tagged.unionByName(validation.coalesce(tasks).withColumn("_part", F.lit("validation")))
    inputs = normalise.transform(tagged).select("_network_input", label, "_part").persist()
    train_inputs = inputs.where(F.col("_part") == "train")
    weights = None
    history = []
    network = None
    try:
        for r in range(1, rounds + 1):
            est = MultilayerPerceptronClassifier(
                featuresCol="_network_input", labelCol=label, layers=layers,
                maxIter=iters_per_round, seed=seed, solver="l-bfgs", blockSize=128)
            if weights is not None:
                est = est.setInitialWeights(weights)
            network = est.fit(train_inputs)
            weights = network.weights
            measured = {row["_part"]: row for row in
                        loss_and_accuracy(score(network, inputs), label, ["_part"]).collect()}
            val = measured.get("validation")
            history.append({
                "round": r, "loss": measured["train"]["loss"], "accuracy": measured["train"]["accuracy"],
                "val_loss": val["loss"] if val else None, "val_accuracy": val["accuracy"] if val else None,
            })
    finally:
        inputs.unpersist()
    # No solver iterations: the model has exactly these weights.
    raw = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=layers, maxIter=0).setInitialWeights(
        raw_input_weights(weights, normalise.mean.toArray(), normalise.std.toArray(), layers[1]))
    return NetworkFit(model=raw.fit(train), history=history)


def raw_input_weights(weights: Vector, mean: np.ndarray, deviation: np.ndarray, units: int) -> Vector:
    """Weights of a network on z-scores as those of the same network on raw inputs.

    The first layer's ``units`` weights of each input come first, then its offsets.
    """
    values = weights.toArray().copy()
    first = values[:len(mean) * units].reshape(len(mean), units)
    first *= np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)[:, None]
    values[len(mean) * units:(len(mean) + 1) * units] -= mean @ first
    return Vectors.dense(values)
