"""Feature preparation, training, scoring and evaluation jobs.

Training takes these steps: clean the
history, code categories over all cleaned rows, balance the classes by
sampling 'No' rows down, standardise over the balanced rows, hold out 20%
by record id, then fit a random forest and a logistic regression on the
standardised features and a feed-forward network on the raw features.
All three are evaluated on the same test rows.

Rule-based scores (an age-and-smoking score and two single-variable
scores) let the evaluation jobs run without any fitted model.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.functions.columns import age_midpoint, label_to_binary, prediction_to_label
from cardioscope.operators import encoding, evaluation, models, sampling
from cardioscope.operators.cleaning import clean_records
from cardioscope.plans.sql_fragments import AGE_MIDPOINT_SQL, CLEANED_WHERE, RECORD_COLUMNS_SQL
from cardioscope.schema import CATEGORICAL_FEATURES, FEATURE_SLOTS, LABEL, PREDICTED_LABEL, REPORT_COLUMNS, WIRE_TO_COLUMN
from cardioscope.session import checkpoint_rows, job_dir
from cardioscope.sources.records import read_report, read_survey_records
from cardioscope.sources.sinks import write_csv_report

SEED = 42
#: Training rows are held in this many partitions, or more where these would exceed the rows below.
FIT_PARTITIONS = 24
FIT_PARTITION_ROWS = 200_000

# --------------------------------------------------------------------------
# Rule-based scores


def age_smoking_score() -> F.Column:
    """The age midpoint, plus 20 for smokers, as a share of 128."""
    m = age_midpoint("age_category").cast("double")
    smoker = F.col("smoking_history") == F.lit("Yes")
    return F.when(smoker, m + F.lit(20.0)).otherwise(m) / F.lit(128.0)


def rule_scores(cleaned: DataFrame) -> DataFrame:
    """Labelled cleaned rows with three rule-based scores in [0, 1]-ish scale.

    age_smoking: (age midpoint + 20 for smokers) / 128; age: midpoint / 128;
    bmi: BMI / 64.  Only rows labelled exactly 'Yes' or 'No' are scored.
    """
    m = age_midpoint("age_category").cast("double")
    return (
        cleaned.withColumn("label", label_to_binary(LABEL, "int"))
        .where(F.col("label").isNotNull())
        .select(
            "record_id", "label",
            age_smoking_score().alias("score"),
            (m / F.lit(128.0)).alias("age_score"),
            (F.col("bmi") / F.lit(64.0)).alias("bmi_score"),
        )
    )


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """record_id, label, score and prediction of the age-and-smoking score."""
    cleaned = clean_records(read_survey_records(spark, tables_dir), with_ratio=False)
    return rule_scores(cleaned).select(
        "record_id", "label", "score", evaluation.threshold("score").alias("prediction"))


SCORED_ROWS_SQL = f"""
SELECT record_id,
       CAST(CASE WHEN heart_disease = 'Yes' THEN 1 ELSE 0 END AS INT) AS label,
       (CASE WHEN smoking_history = 'Yes' THEN {AGE_MIDPOINT_SQL} + 20 ELSE {AGE_MIDPOINT_SQL} END) / 128.0
         AS score
FROM survey_records WHERE {CLEANED_WHERE} AND heart_disease IN ('Yes', 'No')"""
THRESHOLD_SCORES_SQL = f"""
SELECT record_id, label, score, CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INT) AS prediction
FROM ({SCORED_ROWS_SQL}) s"""
CONFUSION_COUNTS_SQL = f"""
SELECT COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM ({THRESHOLD_SCORES_SQL}) t"""
CONFUSION_MATRIX_SQL = f"""
SELECT a.actual, p.predicted,
       CAST(COUNT(t.label) AS BIGINT) AS n
FROM (VALUES ('No', 0), ('Yes', 1)) a(actual, y)
CROSS JOIN (VALUES ('No', 0), ('Yes', 1)) p(predicted, q)
LEFT JOIN ({THRESHOLD_SCORES_SQL}) t ON t.label = a.y AND t.prediction = p.q
GROUP BY a.actual, p.predicted"""
ACCURACY_SQL = f"""
SELECT CAST(tn + tp AS DOUBLE) / NULLIF(tn + fp + fn + tp, 0) AS accuracy FROM ({CONFUSION_COUNTS_SQL}) c"""
BINARY_PRF_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
m AS (SELECT COALESCE(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0) AS precision,
             COALESCE(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0) AS recall FROM c)
SELECT precision, recall,
       COALESCE(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM m"""
WEIGHTED_PRF_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (
  SELECT CAST(tn + fn + fp + tp AS DOUBLE) AS total,
         tn + fp AS n0, fn + tp AS n1,
         COALESCE(tn / NULLIF(CAST(tn + fn AS DOUBLE), 0), 0) AS p0,
         COALESCE(tn / NULLIF(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
         COALESCE(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0) AS p1,
         COALESCE(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0) AS r1
  FROM c)
SELECT (n0 * p0 + n1 * p1) / total AS weighted_precision,
       (n0 * r0 + n1 * r1) / total AS weighted_recall,
       (n0 * COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0)
        + n1 * COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0)) / total AS weighted_f1
FROM k"""
ROC_AUC_SQL = f"""
WITH s AS ({SCORED_ROWS_SQL}),
g AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos,
             COUNT(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY score),
c AS (SELECT pos, neg, COALESCE(SUM(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING), 0) AS below FROM g)
SELECT CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc FROM c"""
LOG_LOSS_SQL = f"""
SELECT AVG(-(label * ln(greatest(least(score, 1 - 1e-7), 1e-7))
             + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-7), 1e-7)))) AS log_loss
FROM ({SCORED_ROWS_SQL}) s"""


CLEANED_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, bmi / {AGE_MIDPOINT_SQL} AS bmi_age_ratio
FROM survey_records WHERE {CLEANED_WHERE}"""
CATEGORICAL_COLUMNS_SQL = ("general_health, checkup, sex, age_category, smoking_history, exercise, "
                           "skin_cancer, other_cancer, depression, diabetes, arthritis")
INDEX_CATEGORIES_SQL = f"""
WITH c AS (SELECT {CATEGORICAL_COLUMNS_SQL} FROM survey_records WHERE {CLEANED_WHERE}),
l AS (UNPIVOT c ON {CATEGORICAL_COLUMNS_SQL} INTO NAME "column" VALUE value),
n AS (SELECT "column", value, COUNT(*) AS n FROM l GROUP BY "column", value)
SELECT "column", value, n,
       CAST(ROW_NUMBER() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
FROM n"""
INDEX_LABEL_SQL = f"""
SELECT record_id, heart_disease,
       CAST(CASE WHEN heart_disease = 'Yes' THEN 1 WHEN heart_disease = 'No' THEN 0 END AS DOUBLE) AS label
FROM survey_records WHERE {CLEANED_WHERE}"""


def _coded(column: str) -> str:
    return (f"(SELECT code FROM codes WHERE codes.\"column\" = '{column}' "
            f"AND codes.value = r.{column})")


FEATURE_ARRAY_SQL = "[" + ", ".join(
    _coded(c) if coded else f"r.{c}" for c, coded in FEATURE_SLOTS) + "]::DOUBLE[]"
ASSEMBLE_FEATURES_SQL = f"""
WITH codes AS ({INDEX_CATEGORIES_SQL})
SELECT r.record_id, {FEATURE_ARRAY_SQL} AS features
FROM survey_records r WHERE {CLEANED_WHERE.replace("bmi >", "r.bmi >").replace("bmi <", "r.bmi <")}"""
STANDARDIZE_SQL = f"""
WITH f AS ({ASSEMBLE_FEATURES_SQL}),
x AS (SELECT row_number() OVER () AS rid, record_id, features FROM f),
l AS (SELECT rid, record_id, i, features[i] AS v FROM x, range(1, 19) t(i)),
s AS (SELECT i, AVG(v) AS m, STDDEV_SAMP(v) AS sd FROM l GROUP BY i)
SELECT record_id,
       list(CASE WHEN s.sd > 0 THEN (l.v - s.m) / s.sd ELSE 0.0 END ORDER BY l.i)::DOUBLE[]
         AS scaled_features
FROM l JOIN s USING (i)
GROUP BY rid, record_id"""
COMPARE_SCORERS_SQL = f"""
WITH base AS ({SCORED_ROWS_SQL.replace("AS score", "AS score, " + AGE_MIDPOINT_SQL + " / 128.0 AS age_score, bmi / 64.0 AS bmi_score")}),
s AS (
  SELECT 'age_smoking' AS scorer, label, score FROM base
  UNION ALL SELECT 'age', label, age_score FROM base
  UNION ALL SELECT 'bmi', label, bmi_score FROM base
),
p AS (SELECT scorer, label, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM s),
g AS (SELECT scorer, score, COUNT(*) FILTER (WHERE label = 1) AS pos,
             COUNT(*) FILTER (WHERE label = 0) AS neg FROM p GROUP BY scorer, score),
a AS (SELECT scorer, SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) AS auc
      FROM (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY scorer ORDER BY score
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                        AS below FROM g) t
      GROUP BY scorer),
c AS (SELECT scorer,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM p GROUP BY scorer),
k AS (SELECT scorer, CAST(tn + fn + fp + tp AS DOUBLE) AS total, tn, fp, fn, tp,
             tn + fp AS n0, fn + tp AS n1,
             COALESCE(tn / NULLIF(CAST(tn + fn AS DOUBLE), 0), 0) AS p0,
             COALESCE(tn / NULLIF(CAST(tn + fp AS DOUBLE), 0), 0) AS r0,
             COALESCE(tp / NULLIF(CAST(tp + fp AS DOUBLE), 0), 0) AS p1,
             COALESCE(tp / NULLIF(CAST(tp + fn AS DOUBLE), 0), 0) AS r1 FROM c)
SELECT k.scorer, a.auc, (tn + tp) / total AS accuracy,
       (n0 * p0 + n1 * p1) / total AS weighted_precision,
       (n0 * r0 + n1 * r1) / total AS weighted_recall,
       (n0 * COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0)
        + n1 * COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0)) / total AS weighted_f1,
       p1 AS precision, r1 AS recall, COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1
FROM k JOIN a USING (scorer)"""


def threshold_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled cleaned rows with the age-and-smoking score and its prediction."""
    return scored_rows(spark, tables_dir)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the age-and-smoking score."""
    return evaluation.roc_auc(scored_rows(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the age-and-smoking score's predictions."""
    counts = evaluation.confusion_counts(scored_rows(spark, tables_dir))
    return counts.select(evaluation.accuracy_col().alias("accuracy"))


def weighted_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-size weighted precision, recall and F1 of the rule-based predictions."""
    return evaluation.confusion_counts(scored_rows(spark, tables_dir)).select(
        *evaluation.weighted_prf_cols())


def binary_prf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 of the rule-based predictions."""
    return evaluation.confusion_counts(scored_rows(spark, tables_dir)).select(
        *evaluation.binary_prf_cols())


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four cells (actual, predicted) in {No, Yes}^2, zero cells kept."""
    counts = evaluation.confusion_counts(scored_rows(spark, tables_dir))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
        for a, p, c in (("No", "No", "tn"), ("No", "Yes", "fp"), ("Yes", "No", "fn"), ("Yes", "Yes", "tp"))
    ])))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clipped cross-entropy of the age-and-smoking score."""
    return evaluation.log_loss(scored_rows(spark, tables_dir))


def compare_scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three rule-based scorers on the same rows, by AUC and confusion metrics."""
    cleaned = clean_records(read_survey_records(spark, tables_dir), with_ratio=False)
    scores = rule_scores(cleaned)
    long = scores.select("label", F.inline(F.array(
        F.struct(F.lit("age_smoking").alias("scorer"), F.col("score").alias("score")),
        F.struct(F.lit("age").alias("scorer"), F.col("age_score").alias("score")),
        F.struct(F.lit("bmi").alias("scorer"), F.col("bmi_score").alias("score")),
    ))).withColumn("prediction", evaluation.threshold("score"))
    return evaluation.metrics_table(long, groups=["scorer"])


# --------------------------------------------------------------------------
# Sampling and splitting jobs


def cleaned_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned survey history with the BMI-to-age ratio."""
    return clean_records(read_survey_records(spark, tables_dir))


def fraction_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                    seed: int = SEED) -> DataFrame:
    """A seeded sample of the raw records by record id."""
    return sampling.fraction_sample(read_survey_records(spark, tables_dir), fraction, seed)


def balance_classes(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Cleaned records with 'No' rows sampled down to about the 'Yes' count."""
    return sampling.balance_classes(cleaned_records(spark, tables_dir), seed)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_records(spark, tables_dir).where(F.col(LABEL).isin("Yes", "No"))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled cleaned records marked 'train' or 'test' by record id."""
    return sampling.train_test_split(_labelled(spark, tables_dir), seed).select(
        "record_id", LABEL, "split")


def validation_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Labelled cleaned records marked 'train', 'validation' or 'test'."""
    return sampling.validation_split(_labelled(spark, tables_dir), seed).select(
        "record_id", LABEL, "split")


# --------------------------------------------------------------------------
# Feature jobs


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency codes of the eleven categorical answers over cleaned rows."""
    return encoding.category_codes(cleaned_records(spark, tables_dir))


def index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed label codes of cleaned rows (No 0, Yes 1)."""
    return encoding.with_label(cleaned_records(spark, tables_dir)).select("record_id", LABEL, "label")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw 18-slot feature array of each cleaned row."""
    cleaned = cleaned_records(spark, tables_dir)
    prep = encoding.unscaled_preparation(encoding.category_codes(cleaned))
    return encoding.as_arrays(prep.transform(cleaned), encoding.FEATURES).select(
        "record_id", encoding.FEATURES)


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z-scored 18-slot feature array of each cleaned row."""
    cleaned = cleaned_records(spark, tables_dir)
    prep = encoding.fit_preparation(cleaned)
    return encoding.as_arrays(prep.transform(cleaned), encoding.SCALED).select(
        "record_id", encoding.SCALED)


@dataclass
class TrainingSet:
    """Balanced, prepared rows with split labels, and the fitted preparation."""

    preparation: encoding.Preparation
    rows: DataFrame


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions for ``rows`` training rows, at most the session's shuffle partitions.

    Iterative fits run one task per partition in every pass.  A forest's task
    delivers statistics of all open nodes of all trees, however few rows it has,
    so small partitions cost more than their rows.  The number follows from the
    rows alone, since a forest's bootstrap samples depend on it.
    """
    wanted = max(FIT_PARTITIONS, math.ceil(rows / FIT_PARTITION_ROWS))
    return min(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def balanced_training_set(cleaned: DataFrame, seed: int = SEED) -> TrainingSet:
    """Codes over all cleaned rows, balance, scale over balanced rows, split by id.

    ``split`` is 'train', 'validation' or 'test'; the forest and the
    regression train on 'train' and 'validation' together (the 80% side).
    The history is read twice: once to count the values of all categories, the
    label among them, and once to write the balanced rows.  All else reads the
    written rows.
    """
    spark = cleaned.sparkSession
    counts = encoding.value_counts(cleaned, [*CATEGORICAL_FEATURES, LABEL])
    sizes = {row.value: row.n for row in counts.where((F.col("column") == LABEL) & F.col("value").isin("Yes", "No")).collect()}
    balanced = sampling.keep_balanced(cleaned, sizes.get("Yes", 0), sizes.get("No", 0), seed)
    raw = encoding.unscaled_preparation(encoding.codes_of(counts.where(F.col("column") != LABEL)))
    rows = sampling.validation_split(encoding.with_label(raw.transform(balanced)), seed)
    # Rows are sorted within partitions, so that seeded sampling inside the
    # estimators sees the same order on every run.
    partitions = fit_partitions(spark, 2 * sizes.get("Yes", 0))
    rows = checkpoint_rows(rows.repartition(partitions, "record_id").sortWithinPartitions("record_id"))
    preparation, scaler = encoding.with_scaler(raw, rows)
    return TrainingSet(preparation, scaler.transform(rows))


def training_set(spark: SparkSession, tables_dir: str, seed: int = SEED) -> TrainingSet:
    """The balanced, prepared rows of the survey history."""
    return balanced_training_set(cleaned_records(spark, tables_dir), seed)


def prepare_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced training rows with label, raw and standardised features."""
    ts = training_set(spark, tables_dir)
    return encoding.as_arrays(ts.rows, encoding.FEATURES, encoding.SCALED).select(
        "record_id", "label", encoding.FEATURES, encoding.SCALED)


# --------------------------------------------------------------------------
# Models


def _train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") != "test")


def _test_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "test")


def _prediction_rows(scored: DataFrame) -> DataFrame:
    return scored.select("record_id", "label", "p_yes", "prediction")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the 100-tree forest on standardised features."""
    ts = training_set(spark, tables_dir)
    forest = models.fit_forest(_train_rows(ts.rows), seed=SEED)
    return _prediction_rows(models.score(forest, _test_rows(ts.rows)))


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out predictions of the unpenalised logistic regression."""
    ts = training_set(spark, tables_dir)
    model = models.fit_logistic(_train_rows(ts.rows))
    return _prediction_rows(models.score(model, _test_rows(ts.rows), strict_threshold=True))


def _network(ts: TrainingSet) -> models.NetworkFit:
    train = ts.rows.where(F.col("split") == "train")
    val = ts.rows.where(F.col("split") == "validation")
    return models.fit_network(train, val, features=encoding.FEATURES, seed=SEED)


def neural_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions of the 18-64-32 network trained on raw features."""
    ts = training_set(spark, tables_dir)
    fit = _network(ts)
    return _prediction_rows(models.score(fit.model, _test_rows(ts.rows), strict_threshold=True))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round: loss and accuracy on training and validation rows."""
    ts = training_set(spark, tables_dir)
    fit = _network(ts)
    return spark.createDataFrame(
        [(h["round"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"]) for h in fit.history],
        "round int, loss double, accuracy double, val_loss double, val_accuracy double")


def _forest_fit(spark: SparkSession, tables_dir: str):
    ts = training_set(spark, tables_dir)
    return ts, models.fit_forest(_train_rows(ts.rows), seed=SEED)


def fit_forest_on_history(spark: SparkSession, tables_dir: str):
    """The preparation and the forest, fitted to the training rows of the history."""
    ts, forest = _forest_fit(spark, tables_dir)
    return ts.preparation, forest


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forest's impurity importances by feature name."""
    _, forest = _forest_fit(spark, tables_dir)
    return models.importances(spark, forest)


def top_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most important features, largest first (ties by name)."""
    from cardioscope.operators.ordering import top_n

    table = feature_importance(spark, tables_dir)
    return top_n(table, [F.col("importance").desc(), F.col("feature").asc()], k).select(
        "rank", "feature", "importance")


def score_records(preparation: encoding.Preparation, forest, records: DataFrame) -> DataFrame:
    """Cleaned records scored by the preparation and forest: p_yes and prediction."""
    return models.score(forest, preparation.transform(records))


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned record (any label) scored with the fitted preparation and forest."""
    ts, forest = _forest_fit(spark, tables_dir)
    cleaned = cleaned_records(spark, tables_dir)
    return score_records(ts.preparation, forest, cleaned).select("record_id", "p_yes", "prediction")


def save_models(preparation: encoding.Preparation, forest, folder: str) -> tuple[str, str]:
    """Write the preparation and the forest under ``folder``, which must not hold models yet."""
    prep_path, forest_path = f"{folder}/preparation", f"{folder}/forest"
    preparation.save(prep_path)
    forest.save(forest_path)
    return prep_path, forest_path


def load_models(spark: SparkSession, folder: str) -> tuple[encoding.Preparation, RandomForestClassificationModel]:
    return (encoding.Preparation.load(spark, f"{folder}/preparation"),
            RandomForestClassificationModel.load(f"{folder}/forest"))


def score_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the preparation and forest, load them back and score cleaned records."""
    ts, forest = _forest_fit(spark, tables_dir)
    folder = job_dir(spark, "models", fresh=True)
    save_models(ts.preparation, forest, folder)
    preparation, loaded = load_models(spark, folder)
    cleaned = cleaned_records(spark, tables_dir)
    return score_records(preparation, loaded, cleaned).select("record_id", "p_yes", "prediction")


def prediction_report(test_scored: DataFrame) -> DataFrame:
    """The 12-column report: eleven copied answers (wire names) and a Yes/No prediction."""
    return test_scored.select(
        *[F.col(WIRE_TO_COLUMN[w]).alias(w) for w in REPORT_COLUMNS],
        prediction_to_label("prediction").alias(PREDICTED_LABEL),
    )


@dataclass
class ForestRun:
    """The fitted preparation and forest, where they were saved, and the report."""

    training: TrainingSet
    forest: object
    test_scored: DataFrame
    model_folder: str
    report_path: str


def fit_save_and_report(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        ts: TrainingSet | None = None) -> ForestRun:
    """Fit the forest, save preparation and forest, write its hold-out report."""
    ts = ts or training_set(spark, tables_dir, seed)
    forest = models.fit_forest(_train_rows(ts.rows), seed=seed)
    test_scored = models.score(forest, _test_rows(ts.rows))
    folder = job_dir(spark, "models", fresh=True)
    save_models(ts.preparation, forest, folder)
    report_path = job_dir(spark, "prediction_report", fresh=True)
    write_csv_report(prediction_report(test_scored), report_path)
    return ForestRun(ts, forest, test_scored, folder, report_path)


@dataclass
class TrainingRun:
    metrics: DataFrame
    importances: DataFrame
    history: DataFrame
    report_path: str
    model_folder: str


def train_and_compare(spark: SparkSession, tables_dir: str, seed: int = SEED) -> TrainingRun:
    """Fit forest, regression and network; save models and the forest's report.

    Metrics come from one grouped evaluation over the union of the three
    models' test predictions.
    """
    ts = training_set(spark, tables_dir, seed)
    train, test = _train_rows(ts.rows), _test_rows(ts.rows)
    # The three fits are independent chains of short Spark jobs over the same
    # checkpointed rows; submitting them from three threads lets the
    # scheduler overlap them instead of leaving cores idle between jobs.
    with ThreadPoolExecutor(max_workers=3) as pool:
        forest_job = pool.submit(fit_save_and_report, spark, tables_dir, seed, ts)
        logistic_job = pool.submit(models.fit_logistic, train)
        network_job = pool.submit(_network, ts)
        run, logistic, network = forest_job.result(), logistic_job.result(), network_job.result()
    scored = (
        run.test_scored.select(F.lit("random_forest").alias("model"), "label", "p_yes", "prediction")
        .unionByName(models.score(logistic, test, strict_threshold=True).select(
            F.lit("logistic_regression").alias("model"), "label", "p_yes", "prediction"))
        .unionByName(models.score(network.model, test, strict_threshold=True).select(
            F.lit("neural_network").alias("model"), "label", "p_yes", "prediction"))
    )
    metrics = evaluation.metrics_table(scored, score="p_yes", groups=["model"])
    history = spark.createDataFrame(
        [(h["round"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"]) for h in network.history],
        "round int, loss double, accuracy double, val_loss double, val_accuracy double")
    return TrainingRun(metrics, models.importances(spark, run.forest), history,
                       run.report_path, run.model_folder)


def train_and_compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out metrics of forest, regression and network, one row each."""
    return train_and_compare(spark, tables_dir).metrics


def export_prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the forest, write its hold-out report as CSV, and read it back."""
    run = fit_save_and_report(spark, tables_dir)
    return read_report(spark, run.report_path)


def recheck_report(report: DataFrame) -> DataFrame:
    """Accuracy, class-1 precision/recall/F1 and confusion counts from a report."""
    pairs = report.select(
        label_to_binary("Heart_Disease").alias("label"),
        label_to_binary(PREDICTED_LABEL).alias("prediction"),
    ).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    counts = evaluation.confusion_counts(pairs)
    return counts.select(
        F.coalesce(evaluation.accuracy_col(), F.lit(0.0)).alias("accuracy"),
        *evaluation.binary_prf_cols(), "tn", "fp", "fn", "tp")


def recheck_prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics recomputed from the exported report's two label columns."""
    run = fit_save_and_report(spark, tables_dir)
    return recheck_report(read_report(spark, run.report_path))
