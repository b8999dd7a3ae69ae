"""Model jobs: invariants of fitted models and their outputs (no pinned weights)."""

import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardioscope.operators import evaluation, models
from cardioscope.plans import training
from cardioscope.schema import FEATURE_NAMES


@pytest.fixture(scope="module")
def run(spark, tables_dir):
    return training.train_and_compare(spark, tables_dir)


def test_compare_models_metrics(run):
    rows = {r.model: r for r in run.metrics.collect()}
    assert set(rows) == {"random_forest", "logistic_regression", "neural_network"}
    for r in rows.values():
        for v in (r.auc, r.accuracy, r.weighted_precision, r.weighted_recall, r.weighted_f1,
                  r.precision, r.recall, r.f1):
            assert 0.0 <= v <= 1.0
        assert abs(r.weighted_recall - r.accuracy) < 1e-12
        assert r.auc > 0.55


def test_importances_sum_to_one(run):
    rows = run.importances.collect()
    assert [r.feature for r in rows] == FEATURE_NAMES
    assert all(r.importance >= 0 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_history_has_ten_rounds(run):
    rows = run.history.orderBy("round").collect()
    assert [r.round for r in rows] == list(range(1, 11))
    for r in rows:
        assert r.loss >= 0 and r.val_loss >= 0 and 0 <= r.accuracy <= 1 and 0 <= r.val_accuracy <= 1


def test_report_round_trip_and_recheck(spark, run):
    report = training.read_report(spark, run.report_path)
    assert report.columns[-1] == "Predicted_Heart_Disease" and len(report.columns) == 12
    assert {r[0] for r in report.select("Predicted_Heart_Disease").distinct().collect()} <= {"Yes", "No"}
    check = training.recheck_report(report).first()
    assert check.tn + check.fp + check.fn + check.tp == report.count()
    assert check.accuracy > 0.5


def test_report_rows_equal_source_records(spark, tables_dir):
    run = training.fit_save_and_report(spark, tables_dir)
    written = training.read_report(spark, run.report_path)
    expected = training.prediction_report(run.test_scored)
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0


def test_forest_rerun_is_identical(spark, tables_dir):
    first = training.random_forest(spark, tables_dir)
    second = training.random_forest(spark, tables_dir)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0


def test_saved_models_score_like_fitted(spark, tables_dir):
    fitted = training.fit_save_and_report(spark, tables_dir)
    preparation, forest = training.load_models(spark, fitted.model_folder)
    cleaned = training.cleaned_records(spark, tables_dir)
    scored = training.score_records(preparation, forest, cleaned)
    before = training.score_records(fitted.training.preparation, fitted.forest, cleaned)
    diff = scored.select("record_id", "p_yes").exceptAll(before.select("record_id", "p_yes"))
    assert diff.count() == 0
    bad = scored.where((F.col("p_yes") < 0) | (F.col("p_yes") > 1)
                       | ((F.col("p_yes") > 0.5) & (F.col("prediction") != 1.0))
                       | ((F.col("p_yes") < 0.5) & (F.col("prediction") != 0.0)))
    assert bad.count() == 0
    assert scored.count() == cleaned.count()


def test_logistic_regression_outputs(spark, tables_dir):
    out = training.logistic_regression(spark, tables_dir)
    test_ids = training.train_test_split(spark, tables_dir).where("split = 'test'")
    balanced_test = training.training_set(spark, tables_dir).rows.where("split = 'test'")
    assert out.count() == balanced_test.count()
    assert out.where(F.col("prediction") != F.when(F.col("p_yes") > 0.5, 1.0).otherwise(0.0)).count() == 0
    auc = evaluation.roc_auc(out, score="p_yes").first().auc
    assert auc > 0.55
    assert out.join(test_ids, "record_id", "left_anti").count() == 0
    assert not math.isnan(auc)


def test_network_takes_raw_inputs(spark, tables_dir):
    """The delivered network has no scaler before it, and scores like the one that was measured in training."""
    ts = training.training_set(spark, tables_dir)
    fit = training._network(ts)
    assert fit.model.getFeaturesCol() == "features" and list(fit.model.getLayers()) == [18, 64, 32, 2]
    train = models.score(fit.model, ts.rows.where("split = 'train'"))
    measured = models.loss_and_accuracy(train).first()
    assert measured.loss == pytest.approx(fit.history[-1]["loss"]) and measured.accuracy == pytest.approx(fit.history[-1]["accuracy"])
    test = models.score(fit.model, ts.rows.where("split = 'test'"))
    assert evaluation.roc_auc(test, score="p_yes").first().auc > 0.55


def test_neural_classifier_scores_the_test_rows(spark, tables_dir):
    out = training.neural_classifier(spark, tables_dir)
    expected = training.training_set(spark, tables_dir).rows.where("split = 'test'")
    assert out.select("record_id", "label").exceptAll(expected.select("record_id", "label")).count() == 0
    assert out.count() == expected.count()
    assert out.where((F.col("p_yes") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_top_features_lead_the_importances(spark, small_tables_dir):
    table = sorted(((-r.importance, r.feature) for r in training.feature_importance(spark, small_tables_dir).collect()))
    top = training.top_features(spark, small_tables_dir).orderBy("rank").collect()
    assert [(r.rank, r.feature, -r.importance) for r in top] == [(k, name, value) for k, (value, name) in enumerate(table[:10], 1)]


def test_batch_scores_equal_those_of_saved_models(spark, small_tables_dir):
    scores, saved = training.batch_score(spark, small_tables_dir), training.score_saved_model(spark, small_tables_dir)
    assert scores.count() == training.cleaned_records(spark, small_tables_dir).count()
    assert scores.exceptAll(saved).count() == 0 and saved.exceptAll(scores).count() == 0


def test_network_solver_runs_few_tasks_per_pass(spark, monkeypatch):
    # Made-up rows in many partitions, as a large history has them.
    rows = spark.range(0, 400, 1, 100).select(
        array_to_vector(F.array(*[F.rand(i) for i in range(18)])).alias("features"), (F.col("id") % 2).cast("double").alias("label"))
    partitions, fit = [], models.MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(models.MultilayerPerceptronClassifier, "fit",
                        lambda solver, df: partitions.append(df.rdd.getNumPartitions()) or fit(solver, df))
    assert len(models.fit_network(rows, rows, rounds=1).history) == 1
    assert partitions[0] <= 2 * models.NETWORK_TASKS_PER_CORE * spark.sparkContext.defaultParallelism < 100


def test_training_rows_lie_in_few_partitions(spark, small_tables_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "90")
    try:
        assert training.training_set(spark, small_tables_dir).rows.rdd.getNumPartitions() == training.FIT_PARTITIONS
        assert training.fit_partitions(spark, 40 * training.FIT_PARTITION_ROWS + 1) == 41
        assert training.fit_partitions(spark, 400 * training.FIT_PARTITION_ROWS) == 90
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_models_score_after_an_observed_job(spark, small_tables_dir):
    rows = spark.range(3)
    seen = Observation()
    rows.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    ts = training.training_set(spark, small_tables_dir)
    network = models.MultilayerPerceptronClassifier(layers=[18, 2], maxIter=1).fit(ts.rows)
    for model in (models.fit_forest(ts.rows, trees=2, depth=2), models.fit_logistic(ts.rows), network):
        assert models.score(model, ts.rows).where("p_yes between 0 and 1").count() == ts.rows.count()
