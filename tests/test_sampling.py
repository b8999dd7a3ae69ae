"""Samples and splits: tolerance, repeatability, independence from layout."""

import math

from pyspark.sql import functions as F

from cardioscope.operators import sampling
from cardioscope.plans import training
from cardioscope.sources.records import read_survey_records


def _ids(df):
    return {r[0] for r in df.select("record_id").distinct().collect()}


def test_fraction_sample_tolerance_and_layout(spark, tables_dir):
    records = read_survey_records(spark, tables_dir)
    d = records.select("record_id").distinct().count()
    kept = sampling.fraction_sample(records, 0.1, 42)
    k = kept.select("record_id").distinct().count()
    assert abs(k - 0.1 * d) <= 4 * math.sqrt(d * 0.1 * 0.9) + 1
    shuffled = sampling.fraction_sample(records.repartition(13, "site_code"), 0.1, 42)
    assert _ids(kept) == _ids(shuffled)
    assert _ids(kept) != _ids(sampling.fraction_sample(records, 0.1, 7))
    # copies go together: every kept id keeps all its rows
    per_id = records.groupBy("record_id").count()
    kept_per_id = kept.groupBy("record_id").count()
    assert kept_per_id.join(per_id, ["record_id", "count"], "left_anti").count() == 0


def test_balance_keeps_all_yes_and_samples_no(spark, tables_dir):
    cleaned = training.cleaned_records(spark, tables_dir)
    bal = sampling.balance_classes(cleaned, 42)
    assert set(r[0] for r in bal.select("heart_disease").distinct().collect()) <= {"Yes", "No"}
    assert bal.where("heart_disease = 'Yes'").count() == cleaned.where("heart_disease = 'Yes'").count()
    yes, no = sampling.class_sizes(cleaned)
    p = yes / no
    d_no = cleaned.where("heart_disease = 'No'").select("record_id").distinct().count()
    kept_no = bal.where("heart_disease = 'No'").select("record_id").distinct().count()
    assert abs(kept_no - p * d_no) <= 4 * math.sqrt(d_no * p * (1 - p)) + 1


def test_balance_rejects_one_class(spark):
    import pytest

    df = spark.createDataFrame([(1, "Yes"), (2, "Yes")], "record_id long, heart_disease string")
    with pytest.raises(ValueError):
        sampling.balance_classes(df)


def test_splits_share_test_rows_and_are_disjoint(spark, tables_dir):
    two = training.train_test_split(spark, tables_dir)
    three = training.validation_split(spark, tables_dir)
    test2 = _ids(two.where("split = 'test'"))
    test3 = _ids(three.where("split = 'test'"))
    assert test2 == test3
    assert not (test2 & _ids(two.where("split = 'train'")))
    d = two.select("record_id").distinct().count()
    assert abs(len(test2) - 0.2 * d) <= 4 * math.sqrt(0.16 * d) + 1
    val = _ids(three.where("split = 'validation'"))
    assert abs(len(val) - 0.08 * d) <= 4 * math.sqrt(0.0736 * d) + 1
    assert two.count() == training._labelled(spark, tables_dir).count()
    assert two.groupBy("record_id").agg(F.countDistinct("split").alias("k")).where("k > 1").count() == 0
