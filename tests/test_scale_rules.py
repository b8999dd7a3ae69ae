"""Results that must hold for late messages, tiny fractions, empty tables and very large counts."""

import math

import pytest
from pyspark.sql import functions as F

from cardioscope.operators import cohorts, encoding, evaluation, sampling
from cardioscope.plans import dashboard
from cardioscope.schema import CONSUMPTION, FACETS, REPORT_SCHEMA
from cardioscope.session import job_dir
from cardioscope.sources.records import read_report, report_as_records
from cardioscope.sources.sinks import write_csv_report
from cardioscope.sources.topic import TopicSource
from cardioscope.streaming import jobs


def test_distinct_records_over_many_batches(spark):
    # Made-up messages: partition 1 is read last although its messages are hours older.
    rows = [(f'{{"record_id": {i}, "BMI": {20 + p}}}'.encode(), "t", p, o, 1_800_000_000 + 9000 * (3 - p) + o)
            for p in range(4) for o, i in enumerate(range(10 * p, 10 * p + 15))]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, s long").select(
        F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
        F.timestamp_seconds("s").alias("timestamp"))
    folder = job_dir(spark, "late_topic", fresh=True)
    paths = jobs.StreamPaths.under(job_dir(spark, "late_records", fresh=True))
    for partition in (0, 3, 2, 1):
        messages.where(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(f"{folder}/t")
        jobs.run_to_end(jobs.start_distinct_records(spark, TopicSource(path=f"{folder}/t"), paths))
    got = {r.record_id: (r.partition, r.offset) for r in jobs.read_distinct_records(spark, paths.output).collect()}
    assert got == {i: (p := min(3, i // 10), i - 10 * p) for i in range(45)}


def test_tiny_fraction_keeps_its_share(spark):
    ids = spark.range(4_000_000).withColumnRenamed("id", "record_id")
    kept = sampling.fraction_sample(ids, 0.00001).count()
    assert abs(kept - 40) <= 4 * math.sqrt(40) + 1


def test_auc_without_rows_is_null(spark):
    rows = spark.createDataFrame([], "label int, score double")
    assert [r.auc for r in evaluation.roc_auc(rows).collect()] == [None]


def test_auc_scores_every_row_once(spark):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def model(value):
        scored.add(1)
        return None if value == 7 else float(value % 5)

    rows = spark.range(0, 100, 1, 4).select((F.col("id") % 2).cast("int").alias("label"), model("id").alias("score"))
    auc = evaluation.roc_auc(rows).first().auc
    assert scored.value == 100
    pairs = [(i % 2, i % 5) for i in range(100) if i != 7]
    wins = [(p > n) + (p == n) / 2 for yes, p in pairs if yes for no, n in pairs if not no]
    assert auc == pytest.approx(sum(wins) / len(wins))


def test_report_comes_back_exactly(spark):
    texts = ["", 'say "a, b"', "back\\slash", " spaced ", None, "two\nlines", '"', "No, borderline"]
    names = [field.name for field in REPORT_SCHEMA]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        *(F.col("t").alias(f.name) if f.dataType.simpleString() == "string" else F.lit(1.5).cast(f.dataType).alias(f.name)
          for f in REPORT_SCHEMA))
    path = job_dir(spark, "exact_report", fresh=True)
    write_csv_report(rows, path)
    back = read_report(spark, path)
    assert back.columns == names
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


@pytest.mark.parametrize("number,stored", [(0, True), (1, False)])
def test_first_batch_is_stored_even_if_empty(spark, number, stored):
    folder = job_dir(spark, "empty_batches", fresh=True)
    jobs.BatchWriter(folder, preview_rows=0)(spark.range(0), number)
    if stored:
        assert jobs.read_store(spark, folder).count() == 0
    else:
        with pytest.raises(Exception):
            jobs.read_store(spark, folder)


def test_codes_of_very_many_values(spark):
    # 300,000 made-up comments: number i stands twice if it divides by 3, else once.
    comments = spark.range(300_000).select(
        F.format_string("comment %06d", "id").alias("comment"), (F.col("id") % 3 == 0).alias("twice"))
    rows = comments.unionByName(comments.where("twice")).select("comment", F.lit("same").alias("other"))
    codes = encoding.category_codes(rows, ["comment", "other"])
    i = F.substring("value", 9, 6).cast("int")
    expected = F.when(i % 3 == 0, i / 3).otherwise(100_000 + i - F.floor(i / 3) - 1)
    comment_codes = codes.where(F.col("column") == "comment")
    assert comment_codes.count() == 300_000
    assert comment_codes.where(F.col("code") != expected).count() == 0
    more = rows.unionByName(spark.createDataFrame([("unseen", None)], "comment string, other string"))
    coded = encoding.attach_codes(more, codes, ["comment", "other"])
    assert coded.count() == 400_001
    last = coded.where("comment = 'unseen'").first()
    assert (last.comment_idx, last.other_idx) == (300_000.0, 1.0)


def test_long_lists_in_every_facet_are_not_multiplied_out(spark):
    # Made-up answers; 30 values in each of ten lists would make 30 ** 10 tuples.
    values = [f"v{i}" for i in range(30)]
    rows = [tuple(f"v{(i * (k + 1)) % 33}" for k in range(len(FACETS))) for i in range(200)] + [(None,) * len(FACETS)]
    records = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FACETS))
    lists = ", ".join(f"{f} array<string>" for f in FACETS)
    filters = spark.createDataFrame(
        [(1, *[values] * len(FACETS)), (2, ["v1", None], *[[]] * (len(FACETS) - 1)), (3, *[None] * len(FACETS))],
        f"filter_id long, {lists}")
    records = records.withColumns({"heart_disease": F.lit("No"), **{c: F.lit(1.0) for c, _ in CONSUMPTION}})
    got = {r.filter_id: r.n for r in cohorts.cohort_measures(records, filters).collect()}
    accepted = [row for row in rows if all(v in values for v in row)]
    assert got == {1: len(accepted), 2: sum(row[0] == "v1" for row in rows), 3: len(rows)}


def test_dashboard_figures_over_a_report(spark):
    # Made-up report rows: every answer is Yes, but for the age band, the sex and the numbers.
    answers = {"Age_Category": "60-64", "Sex": "Female"}
    rows = spark.range(4).select(*(
        (F.lit(answers.get(f.name, "Yes")) if f.dataType.simpleString() == "string" else F.col("id") + 20.0)
        .cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA))
    selected = cohorts.facet_filter(report_as_records(rows), {"sex": ["Female"], "diabetes": ["No"]})
    figures = dashboard.figures(selected)
    assert set(figures) == {"class_share", "box_by_age_class", "risk_profile"}
    profile = figures["risk_profile"].first().asDict()
    assert profile == {"heart_disease": "Yes", "n": 4, "smoking_pct": 100.0, "exercise_pct": 100.0,
                       "avg_alcohol": 21.5, "avg_fruit": 21.5, "avg_green_vegetables": 21.5}
    assert figures["box_by_age_class"].first().median == 21.5
    assert dashboard.figures_long(figures).where("figure = 'class_share'").count() == 2
