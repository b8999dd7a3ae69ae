"""Jobs that keep tables and models up to date: small cases with known answers, reruns and interrupted runs."""

import glob
import os
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cardioscope.operators import drift, odds, unifying
from cardioscope.operators.evaluation import weekly_quality
from cardioscope.plans import reports, retraining, serving, streams, training, tuning, uploads
from cardioscope.schema import ANSWERS, FACETS, STANDARD_ANSWERS, TEXT_ANSWERS
from cardioscope.session import job_dir, table_path
from cardioscope.sources.csv_upload import header_line
from cardioscope.sources.records import read_survey_records
from cardioscope.sources.topic import decode_topic
from cardioscope.streaming import jobs
from cardioscope.streaming.prediction_store import STORE_SCHEMA, STORED_SCHEMA, PredictionStore
from tests.test_small_cases import complete, records

# --- drift -------------------------------------------------------------------


def distances(first, second):
    return {row.answer: row for row in drift.answer_distances(first, second).collect()}


def test_distances_of_texts_and_numbers(spark):
    nan = float("nan")
    one = records(spark, [complete(sex="1", bmi=1.0, checkup="NaN"), complete(sex="2", bmi=2.0, checkup='"NaN"'), complete(sex=None, bmi=nan)])
    other = records(spark, [complete(sex="2", bmi=2.0), complete(sex="3", bmi=3.0)])
    found = distances(one, other)
    assert set(found) == set(ANSWERS)
    assert (found["sex"].distance, found["bmi"].distance) == (0.5, 0.5)
    assert found["sex"].first_missing == found["bmi"].first_missing == pytest.approx(1 / 3)
    assert found["checkup"].first_missing == pytest.approx(2 / 3) and found["sex"].second_missing == 0
    assert found["exercise"].distance == 0
    assert {name: row.distance for name, row in distances(other, one).items()} == {name: row.distance for name, row in found.items()}
    nobody = distances(one, other.limit(0))
    assert nobody["sex"].second_missing is None and nobody["sex"].distance is None and len(nobody) == 19


def test_number_distance_equals_plain_search(spark):
    draw = random.Random(3)
    sides = [[float(draw.randrange(reach)) for _ in range(n)] for reach, n in ((40, 300), (55, 170))]
    frames = [records(spark, [complete(bmi=x) for x in side]).repartition(3) for side in sides]
    share = [lambda x, side=side: sum(v <= x for v in side) / len(side) for side in sides]
    assert distances(*frames)["bmi"].distance == pytest.approx(max(abs(share[0](x) - share[1](x)) for x in range(60)))


# --- odds ratios -------------------------------------------------------------


def test_odds_ratios_of_two_age_groups(spark):
    def rows(age, a, b, c, d):
        cells = (("Yes", "Yes", a), ("Yes", "No", b), ("No", "Yes", c), ("No", "No", d))
        return [complete(age_category=age, smoking_history=smokes, heart_disease=ill) for smokes, ill, n in cells for _ in range(n)]

    table = records(spark, rows("18-24", 2, 1, 1, 2) + rows("25-29", 1, 1, 1, 1) + [complete(smoking_history="yes"), complete(heart_disease="")])
    found = {row.factor: row for row in odds.factor_odds(table).collect()}
    smoking = found["smoking_history"]
    assert smoking.n == 10 and smoking.crude_odds_ratio == pytest.approx(2.25) and smoking.adjusted_odds_ratio == pytest.approx(2.2)
    assert set(found) == set(odds.FACTORS) and found["exercise"].crude_odds_ratio is None
    swapped = table.replace({"Yes": "No", "No": "Yes"}, subset=["smoking_history"])
    smoking = next(row for row in odds.factor_odds(swapped).collect() if row.factor == "smoking_history")
    assert smoking.crude_odds_ratio == pytest.approx(1 / 2.25) and smoking.adjusted_odds_ratio == pytest.approx(1 / 2.2)
    assert [row.n for row in odds.factor_odds(table.limit(0)).collect()] == [0] * 7


# --- unified records ---------------------------------------------------------


def live_rows(spark, rows):
    """(record id, minute of arrival, partition, offset, changed answers) as rows of a live table."""
    base = records(spark, [complete(record_id=i, site_code=str(n), **answers) for n, (i, *_, answers) in enumerate(rows)])
    places = spark.createDataFrame([(str(n), minute, partition, offset) for n, (_, minute, partition, offset, _) in enumerate(rows)],
                                   "site_code string, minute int, partition int, offset long")
    source = F.when(F.col("partition").isNull(), "history").otherwise("stream")
    return base.join(places, "site_code").select(
        source.alias("source"), "record_id", "site_code", F.timestamp_seconds(F.col("minute") * 60).alias("arrived_at"),
        "partition", "offset", *ANSWERS)


def test_unified_records_take_the_latest_version(spark):
    table = live_rows(spark, [
        (1, 5, None, None, {"sex": " MALE ", "bmi": float("nan")}), (1, 4, 3, 9, {"sex": "Female"}),
        (2, 5, None, None, {"sex": "Female"}), (2, 5, 0, 7, {"sex": "Female"}), (2, 5, 0, 8, {"sex": "F", "diabetes": "no, BORDERLINE\t"}),
        (None, 9, 1, 1, {})])
    unified = retraining.unify(table, job_dir(spark, "unify_test", fresh=True))
    found = {row.record_id: row for row in unified.rows.collect()}
    assert set(found) == {1, 2}
    assert (found[1].sex, found[1].bmi, found[1].source) == ("Male", None, "history")
    assert (found[2].sex, found[2].diabetes, found[2].source) == (None, "No, borderline", "stream")
    assert [tuple(row) for row in unified.unknown.collect()] == [("sex", "F", 1)]
    assert read_survey_records(spark, unified.folder).select("record_id", "sex").exceptAll(unified.rows.select("record_id", "sex")).count() == 0


def test_case_and_outer_space_change_no_answer(spark):
    assert set(STANDARD_ANSWERS) == set(TEXT_ANSWERS)
    for name, answers in STANDARD_ANSWERS.items():
        texts = spark.createDataFrame([(answer, f" {answer.upper()} \n") for answer in answers], f"{name} string, other string")
        changed = texts.select(F.col("other").alias(name))
        assert [row[0] for row in texts.select(unifying.standard_answer(name)).collect()] == answers
        assert [row[0] for row in changed.select(unifying.standard_answer(name)).collect()] == answers


# --- uploads -----------------------------------------------------------------

# A made-up upload line; the tests change single fields of it.
GOOD = "Good,Past year,Yes,No,No,No,No,No,No,Male,80+,170.0,70.0,24.0,No,1.0,2.0,3.0,4.0"


def upload(spark, files):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate([header_line(), *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def held(spark, tables):
    return [sorted((row.file_name, row.line_no) for row in spark.table(name).collect()) for name in (tables.cleaned, tables.quarantine)]


def test_every_line_is_loaded_or_rejected_once(spark):
    folder = job_dir(spark, "load_test", fresh=True)
    tables = uploads.UploadTables("load_test_cleaned", "load_test_quarantine", folder)
    files = {"a.csv": [GOOD, GOOD + "\r", GOOD.replace("Male", ""), GOOD + ",5", "Good", GOOD.replace("24.0", "60.0"), "",
                       GOOD.replace("No,No,No,No,No,No,Male", 'No,No,No,No,"No, borderline",No,Male'), GOOD.replace("24.0", "x")], "b.csv": []}
    expected = {("a.csv", 8, 3, 2, 2, 1), ("b.csv", 0, 0, 0, 0, 0)}
    for _ in range(2):
        assert {tuple(row) for row in uploads.load_lines(upload(spark, files), tables).collect()} == expected
        cleaned, rejected = held(spark, tables)
        assert cleaned == [("a.csv", n) for n in (2, 3, 9)] and rejected == [("a.csv", n) for n in (4, 5, 6, 7, 10)]
    reasons = {row.line_no: (row.line, row.outcome) for row in spark.table(tables.quarantine).collect()}
    assert reasons[5] == (GOOD + ",5", "malformed") and reasons[7][1] == "implausible" and reasons[10][1] == "incomplete"

    # A new session finds the files but not the names; a run that died before the
    # second append, and lines that came later, are completed.
    spark.sql(f"DROP TABLE {tables.cleaned}")
    again = uploads.UploadTables(tables.cleaned, "load_test_new_quarantine", folder)
    files["b.csv"].append(GOOD)
    uploads.load_lines(upload(spark, files), again)
    assert held(spark, again) == [cleaned + [("b.csv", 2)], rejected]


# --- prediction store --------------------------------------------------------


def scored(spark, messages):
    """(record, partition, offset, second) as scored messages; the offset doubles as score."""
    rows = [(i, partition, offset, second, "No", offset / 100, 0.0) for i, partition, offset, second in messages]
    return spark.createDataFrame(rows, STORE_SCHEMA.toDDL().replace("timestamp TIMESTAMP", "second long")).withColumn(
        "timestamp", F.timestamp_seconds("second")).select(STORE_SCHEMA.names)


def test_store_keeps_the_latest_message_in_any_order(spark):
    batches = [[(1, 0, 10, 50), (2, 0, 11, 50), (3, 1, 5, 70)], [(1, 0, 12, 60), (2, 1, 2, 50), (4, 0, 13, 61)],
               [(1, 0, 14, 55), (3, 1, 5, 70)], []]
    expected = {1: (0, 12), 2: (1, 2), 3: (1, 5), 4: (0, 13)}
    for number, order in enumerate([batches, batches[::-1]]):
        store = PredictionStore(spark, f"order_test_{number}", job_dir(spark, "order_test", fresh=True), buckets=8)
        for batch_id, batch in enumerate(order):
            store.merge(scored(spark, batch), batch_id)
            store.merge(scored(spark, batch), batch_id)  # as after a crash
        assert {row.record_id: (row.partition, row.offset) for row in store.read().collect()} == expected
        assert store.read().count() == 4


def test_only_touched_buckets_are_rewritten(spark):
    store = PredictionStore(spark, "bucket_test", job_dir(spark, "bucket_test", fresh=True), buckets=8)
    store.merge(scored(spark, [(i, 0, i, i) for i in range(100)]), 0)
    folder = store.rows_path.removeprefix("file:")
    before = set(glob.glob(f"{folder}/bucket=*/*.parquet"))
    store.merge(scored(spark, [(7, 0, 200, 500)]), 1)
    after = set(glob.glob(f"{folder}/bucket=*/*.parquet"))
    assert len({os.path.dirname(path) for path in before}) == 8 and len(before & after) == len(before) - 1
    assert store.read().count() == 100 and store.read().where("record_id = 7").first().offset == 200

    # A new session: the catalog has forgotten the store, its files have not.
    spark.sql("DROP TABLE bucket_test")
    assert PredictionStore(spark, "bucket_test", store.folder, buckets=8).read().count() == 100


@pytest.fixture(scope="module")
def models(spark, small_tables_dir):
    folder = job_dir(spark, "models_test", fresh=True)
    serving.train_if_empty(spark, small_tables_dir, folder)
    return folder


def test_live_predictions_equal_batch_scores(spark, small_tables_dir, models):
    version = serving.version_in_use(spark, models)
    for _ in range(2):
        got = streams.live_prediction_store(spark, small_tables_dir, models, "live_test")
        kept = jobs.clean_decoded(decode_topic(streams.record_topic(small_tables_dir).read(spark))).where(
            "payload_record_id is not null").withColumnRenamed("payload_record_id", "record_id")
        latest = unifying.latest_versions(kept, ["timestamp", "partition", "offset"])
        expected = training.score_records(*serving.load_published(spark, models), latest).select(STORE_SCHEMA.names)
        assert got.count() == expected.count() > 0 and got.exceptAll(expected).count() == 0
    assert serving.version_in_use(spark, models) == version


def test_late_records_and_corrections_change_reported_weeks(spark):
    """Made-up predictions: (record, offset, day answered, answer, score)."""
    store = PredictionStore(spark, "week_test", job_dir(spark, "week_test", fresh=True), buckets=4)

    def merge(batch_id, rows):
        rows = [(i, 0, offset, datetime(2026, 10, 30, tzinfo=UTC), answer, p, float(p > 0.5),
                 day and datetime(2026, 10, day, 23, 59, tzinfo=UTC)) for i, offset, day, answer, p in rows]
        store.merge(spark.createDataFrame(rows, STORED_SCHEMA), batch_id)
        return {str(row.week): tuple(row)[1:] for row in weekly_quality(store.read(answer_times=True)).collect()}

    # 4 October 2026 is a Sunday; a record without a time of its own counts when its message came.
    first = merge(0, [(1, 1, 4, "Yes", 0.9), (2, 2, 4, "No", 0.6), (3, 3, 5, "No", 0.2), (4, 4, 5, "maybe", 0.9), (5, 5, None, "Yes", 0.4)])
    assert first == {"2026-09-28": (2, 0.5, 1.0, 0.5, 0.5, 1.0, pytest.approx(2 / 3)),
                     "2026-10-05": (1, 0.0, None, 1.0, 0.0, 0.0, 0.0), "2026-10-26": (1, 1.0, None, 0.0, 0.0, 0.0, 0.0)}
    second = merge(1, [(6, 6, 4, "Yes", 0.6), (3, 7, 5, "Yes", 0.2)])
    assert second["2026-09-28"][:3] == (3, pytest.approx(2 / 3), 0.75) and second["2026-10-05"][:2] == (1, 1.0)
    assert second["2026-10-26"] == first["2026-10-26"]


def test_weekly_quality_covers_every_labelled_prediction(spark, small_tables_dir, models):
    stored = streams.live_prediction_store(spark, small_tables_dir, models, "live_test")
    weeks = streams.live_model_quality(spark, small_tables_dir, models, "live_test").collect()
    assert sum(row.n for row in weeks) == stored.where("heart_disease in ('Yes', 'No')").count() > 0
    assert len({row.week for row in weeks}) == len(weeks) > 1 and all(row.week.weekday() == 0 for row in weeks)


def test_scored_stream_equals_batch_scores(spark, small_tables_dir, models):
    got = streams.stream_score_records(spark, small_tables_dir, models)
    kept = jobs.clean_decoded(decode_topic(streams.record_topic(small_tables_dir).read(spark)))
    expected = training.score_records(*serving.load_published(spark, models), kept)
    columns = ["partition", "offset", *ANSWERS, "bmi_age_ratio", "p_yes", "prediction"]
    assert got.count() == expected.count() and got.select(columns).exceptAll(expected.select(columns)).count() == 0
    assert got.where("predicted_heart_disease != prediction").count() == 0


def test_topic_dump_in_parts_is_scored_whole(spark, small_tables_dir, models):
    folder = job_dir(spark, "tables_in_parts", fresh=True)
    topic = spark.read.parquet(table_path(small_tables_dir, "record_messages"))
    topic.repartition(3, "offset").write.parquet(table_path(folder, "record_messages"))
    single, parts = (streams.stream_score_records(spark, tables, models) for tables in (small_tables_dir, folder))
    assert parts.count() == single.count() > 0 and parts.exceptAll(single).count() == 0


# --- models ------------------------------------------------------------------


def test_the_pair_published_last_is_in_use(spark, models):
    preparation, forest = serving.load_published(spark, models)
    folder = job_dir(spark, "publish_test", fresh=True)
    assert serving.version_in_use(spark, folder) is None
    with pytest.raises(ValueError):
        serving.load_published(spark, folder)
    versions = [serving.publish_models(preparation, forest, folder) for _ in range(3)]
    preparation.save(f"{folder}/half/preparation")  # a job that died before it saved the forest
    assert serving.version_in_use(spark, folder) == versions[-1]


def test_settings_are_ranked_and_repeatable(spark, tables_dir):
    cleaned = training.cleaned_records(spark, tables_dir)
    runs = [tuning.compare_settings(cleaned, [(2, 3), (4, 5)], folds=2).orderBy("rank").collect() for _ in range(2)]
    assert runs[0] == runs[1] and [row.rank for row in runs[0]] == [1, 2]
    assert all(0.5 < row.min_auc <= row.mean_auc <= row.max_auc < 1 for row in runs[0]) and runs[0][0].mean_auc >= runs[0][1].mean_auc


def test_a_better_model_is_promoted_once(spark, small_tables_dir):
    """The model in use was fitted to reversed answers, so any honest one beats it."""
    history = read_survey_records(spark, small_tables_dir)
    balanced = training.balanced_training_set(training.cleaned_records(spark, small_tables_dir))
    from cardioscope.operators.models import fit_forest

    folder = job_dir(spark, "promote_test", fresh=True)
    first = serving.publish_models(balanced.preparation, fit_forest(balanced.rows.withColumn("label", 1 - F.col("label"))), folder)
    rows = history.dropDuplicates(["record_id"]).withColumn("source", F.when(F.col("record_id") % 3 == 0, "stream").otherwise("history"))
    newest = rows.withColumn("arrived_at", F.when(F.col("source") == "stream", F.lit("2027-01-01").cast("timestamp")).otherwise(F.col("arrived_at")))
    known = history.where(F.col("record_id") % 3 != 0)
    used = []
    for _ in range(2):
        result = {row.model: row for row in retraining.compare_and_promote(newest, known, folder).collect()}
        used.append((result["candidate"].in_use, result["current"].in_use, serving.version_in_use(spark, folder)))
        assert result["candidate"].n == result["current"].n > 0
    assert used[0][:2] == (True, False) and used[1][:2] == (False, True) and used[0][2] == used[1][2] != first


# --- dashboard over a report -------------------------------------------------


def test_report_figures_with_live_rows(spark):
    history = records(spark, [complete(record_id=i, sex=sex, bmi=20.0 + i, fried_potato_consumption=90.0)
                              for i, sex in enumerate(["Female", "Female", "Male", ""])])
    path = job_dir(spark, "report_test", fresh=True)
    reports.export_rule_report(history, path)
    live = live_rows(spark, [(9, 1, 0, 1, {"sex": "Female", "arthritis": "No", "fried_potato_consumption": 4.0}),
                             (8, 2, 0, 2, {"sex": "Male"}), (7, 3, 0, 3, {"sex": "Female", "heart_disease": "Yes"})])
    selection = {"sex": ["Female", ""], "arthritis": ["Yes"]}  # the report has no arthritis
    figures = reports.report_figures(reports.read_report(spark, path), live, selection)
    assert {row.heart_disease: row.n for row in figures["class_share"].collect()} == {"No": 4, "Yes": 1}
    assert {row.heart_disease: row.avg_fried_potato for row in figures["risk_profile"].collect()} == {"No": 4.0, "Yes": 2.0}
    latest = [row.record_id for row in figures["latest_rows"].orderBy("rank").collect()]
    assert latest[:2] == [7, 9] and latest[2:] == [None] * 3
    alone = reports.report_figures(reports.read_report(spark, path), live.limit(0), {})
    assert [row.avg_fried_potato for row in alone["risk_profile"].collect()] == [None]


def test_report_dashboard_counts_history_and_live_rows(spark, small_tables_dir):
    rows = reports.report_dashboard(spark, small_tables_dir)
    assert rows.columns == reports.FIGURE_COLUMNS
    selection = reports.cohorts.selection_of(spark.read.parquet(f"{small_tables_dir}/cohort_filters.parquet"))
    known = {facet: values for facet, values in selection.items() if facet in FACETS[:5]}
    history = reports.cohorts.facet_filter(training.cleaned_records(spark, small_tables_dir).where("heart_disease in ('Yes', 'No')"), known)
    live = reports.cohorts.facet_filter(streams.caught_up_table(spark, small_tables_dir).arrivals(), known).where("heart_disease is not null")
    assert rows.where("figure = 'class_share'").agg(F.sum("n")).first()[0] == history.count() + live.count()
