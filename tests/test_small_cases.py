"""Hand-built rows with known answers, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from cardioscope.functions import columns as C
from cardioscope.functions.json_codec import decode_answers, encode_answers
from cardioscope.operators import cleaning, cohorts, encoding, evaluation, ordering, selection_index, summaries
from cardioscope.schema import ANSWER_FIELDS, ANSWERS, FACETS, RECORD_SCHEMA


def records(spark, rows):
    """Records from partial dicts; unspecified fields are null."""
    full = [tuple(r.get(f.name) for f in RECORD_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, RECORD_SCHEMA)


def complete(**over):
    base = {
        "record_id": 1, "site_code": "S", "general_health": "Good", "checkup": "Past year",
        "exercise": "Yes", "heart_disease": "No", "skin_cancer": "No", "other_cancer": "No",
        "depression": "No", "diabetes": "No", "arthritis": "No", "sex": "Female",
        "age_category": "18-24", "height_cm": 170.0, "weight_kg": 70.0, "bmi": 24.0,
        "smoking_history": "No", "alcohol_consumption": 0.0, "fruit_consumption": 10.0,
        "green_vegetables_consumption": 5.0, "fried_potato_consumption": 2.0,
    }
    base.update(over)
    return base


def test_drop_incomplete_null_nan_and_empty(spark):
    df = records(spark, [complete(record_id=1), complete(record_id=2, checkup=None),
                         complete(record_id=3, weight_kg=float("nan")),
                         complete(record_id=4, sex=""), complete(record_id=5, collected_at=None)])
    kept = sorted(r.record_id for r in cleaning.drop_incomplete(df).collect())
    assert kept == [1, 4, 5]


def test_bmi_bounds_are_exclusive(spark):
    df = records(spark, [complete(record_id=i, bmi=b) for i, b in
                         enumerate([10.0, 10.25, 59.75, 60.0, float("nan"), None])])
    assert sorted(r.bmi for r in cleaning.bmi_in_range(df).collect()) == [10.25, 59.75]


@pytest.mark.parametrize("age,mid", [("18-24", 21), ("Age 25-29", 27), ("75-79", 77), ("80+", 80),
                                     ("unknown", 80), (None, 80), ("25 - 29", 80), ("60-64 years", 62), ("", 80)])
def test_age_midpoint(spark, age, mid):
    df = spark.createDataFrame([(age,)], "age_category string")
    assert df.select(C.age_midpoint()).first()[0] == mid


def test_bmi_age_ratio(spark):
    df = spark.createDataFrame([(42.0, "18-24")], "bmi double, age_category string")
    assert df.select(C.bmi_age_ratio()).first()[0] == 2.0


def test_prediction_and_label_codes(spark):
    df = spark.createDataFrame([(1.0, "Yes"), (0.0, "No"), (None, "yes"), (None, "Yes ")],
                               "prediction double, heart_disease string")
    rows = df.select(C.prediction_to_label(), C.label_to_binary()).collect()
    assert [tuple(r) for r in rows] == [("Yes", 1), ("No", 0), ("No", None), ("No", None)]


def test_category_codes_order_by_count_then_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaaccc"], "x string")
    codes = {r.value: r.code for r in encoding.category_codes(df, ["x"]).collect()}
    assert codes == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_standardize_sample_deviation_and_constant(spark):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    vec = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    out = encoding.as_arrays(encoding.scaler().fit(vec).transform(vec), "scaled_features")
    got = sorted(tuple(r.scaled_features) for r in out.collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_json_decode_edge_cases(spark):
    # Made-up message payloads for the decoder, including broken ones.
    msgs = ['{"BMI":25,"z":1}', '{"BMI":"abc","Sex":"F"}', '{"BMI":"25.5","Sex":"F"}',
            '{"bmi":2,"Sex":"F"}', '{"BMI":NaN,"Sex":NaN}', "junk", None, "", "{}",
            '{"BMI": 25.0, "Sex": "M", "rec', '{"BMI":"Infinity","Sex":12.50,"record_id":7}']
    df = spark.createDataFrame([(i, m) for i, m in enumerate(msgs)], "i int, value string")
    out = {r.i: r for r in decode_answers(df, object_flag=True).collect()}
    assert (out[0].bmi, out[0].sex) == (25.0, None)
    assert (out[1].bmi, out[1].sex) == (None, "F")
    assert (out[2].bmi, out[2].sex) == (None, "F")
    assert (out[3].bmi, out[3].sex) == (None, "F")
    assert math.isnan(out[4].bmi) and out[4].sex == '"NaN"'
    for i in (5, 6, 7, 9):
        assert out[i].bmi is None and out[i].sex is None and not out[i].is_object
    assert out[8].is_object and out[8].bmi is None
    assert out[10].bmi == float("inf") and out[10].sex == "12.5" and out[10].payload_record_id == 7


def test_json_round_trip_keeps_nan_and_null(spark):
    row = complete(bmi=float("nan"), sex=None, checkup="No, borderline \"x\"")
    df = records(spark, [row])
    enc = df.select(encode_answers().alias("value"))
    back = decode_answers(enc).select(*ANSWERS).first().asDict()
    for _, name, numeric in ANSWER_FIELDS:
        if numeric and row[name] is not None and math.isnan(row[name]):
            assert math.isnan(back[name])
        else:
            assert back[name] == row[name], name


def test_box_summary_example(spark):
    df = spark.createDataFrame([("k", float(v)) for v in (1, 2, 3, 4, 5, 100)] + [("k", None), ("k", float("nan"))],
                               "heart_disease string, bmi double")
    r = summaries.box_summary(df, ["heart_disease"]).first()
    assert (r.n, r.q1, r.median, r.q3) == (6, 2.25, 3.5, 4.75)
    assert (r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.0, 5.0, 1)


def test_correlation_constant_column_is_null(spark):
    df = spark.createDataFrame([(float(i), 5.0, float(i), float(2 * i), None) for i in range(5)],
                               "bmi double, alcohol_consumption double, fruit_consumption double, "
                               "green_vegetables_consumption double, fried_potato_consumption double")
    cells = {(r.var_x, r.var_y): r.corr for r in summaries.correlation_matrix(df).collect()}
    assert cells[("bmi", "alcohol_consumption")] is None
    assert cells[("alcohol_consumption", "alcohol_consumption")] is None
    assert cells[("bmi", "bmi")] == 1.0
    assert abs(cells[("bmi", "green_vegetables_consumption")] - 1.0) < 1e-12
    assert cells[("fried_potato_consumption", "bmi")] is None


def test_risk_profile_null_flag_stays_in_denominator(spark):
    df = spark.createDataFrame([("Yes", "Yes", 1.0), ("Yes", None, float("nan")), (None, "Yes", 3.0)],
                               "heart_disease string, smoking_history string, alcohol_consumption double")
    df = df.withColumns({c: F.lit(None).cast("string") for c in ("exercise",)}).withColumns(
        {c: F.lit(None).cast("double") for c in ("fruit_consumption", "green_vegetables_consumption",
                                                  "fried_potato_consumption")})
    rows = summaries.risk_profile(df).collect()
    assert len(rows) == 1
    assert rows[0].n == 2 and rows[0].smoking_pct == 50.0 and rows[0].avg_alcohol == 1.0
    assert rows[0].avg_fruit is None


def test_class_share_and_empty_selection(spark):
    df = records(spark, [complete(record_id=i, heart_disease=h) for i, h in
                         enumerate(["No", "No", "Yes", None, "yes"])])
    share = {r.heart_disease: (r.n, r.share, r.rank) for r in summaries.class_share(df).collect()}
    assert share == {"No": (2, 0.5, 1), "Yes": (1, 0.25, 2), "yes": (1, 0.25, 3)}
    assert cohorts.facet_filter(df, {}).count() == 5


SCORES = [(1, 0.9), (1, 0.8), (1, 0.5), (0, 0.7), (0, 0.6), (0, 0.5), (0, 0.3), (0, 0.2)]


@pytest.fixture
def scored(spark):
    df = spark.createDataFrame(SCORES, "label int, score double")
    return df.withColumn("prediction", evaluation.threshold("score"))


def test_metrics_check_case(scored):
    assert round(evaluation.roc_auc(scored).first().auc, 6) == 0.833333
    counts = evaluation.confusion_counts(scored)
    c = counts.first()
    assert (c.tn, c.fp, c.fn, c.tp) == (3, 2, 1, 2)
    assert counts.select(evaluation.accuracy_col()).first()[0] == 0.625
    w = counts.select(*evaluation.weighted_prf_cols()).first()
    assert (round(w[0], 6), round(w[1], 6), round(w[2], 6)) == (0.65625, 0.625, 0.630952)
    b = counts.select(*evaluation.binary_prf_cols()).first()
    assert (round(b[0], 6), round(b[1], 6), round(b[2], 6)) == (0.5, 0.666667, 0.571429)
    assert round(evaluation.log_loss(scored).first().log_loss, 6) == 0.551860


def test_auc_brute_force_with_many_ties(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40)) / 8) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert abs(evaluation.roc_auc(df).first().auc - wins / (len(pos) * len(neg))) < 1e-12


def test_auc_null_when_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert evaluation.roc_auc(df).first().auc is None


def test_head_and_latest_keep_copies(spark):
    from datetime import datetime

    rows = [complete(record_id=i, arrived_at=datetime(2026, 1, 1, i % 5)) for i in range(10)]
    rows.append(dict(rows[0]))
    df = records(spark, rows)
    head = ordering.head_rows(df, 3).collect()
    assert [(r.record_id, r.rank) for r in head] == [(0, 1), (0, 2), (1, 3)]
    latest = ordering.latest_rows(df, 3).collect()
    assert [(r.record_id, r.rank) for r in latest] == [(9, 1), (4, 2), (8, 3)]


def test_approx_quartiles_within_rank_tolerance(spark, tables_dir):
    from cardioscope.plans import exploration

    approx = {(r.age_category, r.heart_disease): r for r in
              exploration.approx_box_by_age_class(spark, tables_dir).collect()}
    raw = exploration.records(spark, tables_dir).where(
        "age_category IS NOT NULL AND heart_disease IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)")
    groups = {}
    for r in raw.select("age_category", "heart_disease", "bmi").collect():
        groups.setdefault((r.age_category, r.heart_disease), []).append(r.bmi)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.n == n and row.q1 <= row.median <= row.q3
        if n < 100:
            continue
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n, (key, p)


def test_cohort_results_same_in_small_blocks(spark, small_tables_dir, monkeypatch):
    from cardioscope.operators import selection_index
    from cardioscope.plans import dashboard

    def results():
        jobs = dashboard.cohort_risk_profile, dashboard.cohort_latest_rows, dashboard.cohort_box_by_age_class
        return [sorted(map(str, job(spark, small_tables_dir).collect())) for job in jobs]

    whole = results()
    monkeypatch.setattr(selection_index, "BLOCK", 3)
    monkeypatch.setattr(selection_index, "STRIDE", 7)
    assert len(list(selection_index.selection_blocks(spark.read.parquet(f"{small_tables_dir}/cohort_filters.parquet")))) == 3
    assert results() == whole


def test_every_selection_is_fetched_once(spark):
    """Also those with the id that a block ends with."""
    no_lists = ", ".join(f"{facet} array<string>" for facet in FACETS)
    filters = spark.createDataFrame([(i, *[None] * len(FACETS)) for i in (3, 2, 1, 2)], f"filter_id long, {no_lists}")
    assert [block.ids.tolist() for block in selection_index.selection_blocks(filters, 2)] == [[1, 2], [2, 3]]


def test_risk_profiles_fetch_no_selection_again(spark, small_tables_dir, monkeypatch):
    filters = spark.read.parquet(f"{small_tables_dir}/cohort_filters.parquet")
    records = spark.read.parquet(f"{small_tables_dir}/survey_records.parquet")
    monkeypatch.setattr(type(filters), "limit", lambda *_: pytest.fail("all selections are sorted again for a block"))
    assert cohorts.cohort_risk_profile(records, filters).count() > 0


def test_candidates_for_latest_rows_are_found_once(spark, small_tables_dir, monkeypatch):
    filters = spark.read.parquet(f"{small_tables_dir}/cohort_filters.parquet")
    records = spark.read.parquet(f"{small_tables_dir}/survey_records.parquet")
    written, write = [], cohorts.materialize
    monkeypatch.setattr(selection_index, "BLOCK", 2)
    monkeypatch.setattr(cohorts, "materialize", lambda rows: written.append(write(rows)) or written[-1])
    latest = cohorts.cohort_latest_rows(records, filters, 2).collect()
    assert len(written) == 1 and written[0].groupBy(*FACETS).count().where("count > 2").isEmpty()
    for row in filters.limit(3).collect():
        matching = cohorts.facet_filter(records, cohorts.selection_of(filters, row.filter_id))
        expected = [tuple(found) for found in ordering.latest_rows(matching, 2).select("rank", "record_id").collect()]
        assert sorted((got.rank, got.record_id) for got in latest if got.filter_id == row.filter_id) == sorted(expected)
