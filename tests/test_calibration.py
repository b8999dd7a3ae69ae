"""Calibrated risk: the published example, and the laws on real scores."""

import pytest
from pyspark.sql import functions as F

from cardioscope.plans import calibration, serving
from cardioscope.session import job_dir


def test_scores_of_four_records(spark):
    rows = spark.createDataFrame([(0.2, 0.0), (0.4, 1.0), (0.4, 0.0), (0.7, 0.0)], "p_yes double, label double")
    risk = [row.risk for row in calibration.with_risk(rows, calibration.fit_calibration(rows)).orderBy("p_yes").collect()]
    assert risk == pytest.approx([0, 1 / 3, 1 / 3, 1 / 3])


def test_risk_follows_the_score_and_keeps_the_mean(spark, tables_dir):
    folder = job_dir(spark, "calibration_test", fresh=True)
    out = calibration.calibrate_risk(spark, tables_dir, folder)
    rows = out.orderBy("p_yes").collect()
    assert out.select("record_id").distinct().count() == len(rows) > 1000
    assert all(a.risk <= b.risk and (a.p_yes < b.p_yes or a.risk == b.risk) for a, b in zip(rows, rows[1:]))
    assert sum(row.risk for row in rows) == pytest.approx(sum(row.label for row in rows))
    saved = calibration.load_calibration(spark, f"{folder}/{serving.version_in_use(spark, folder)}")
    again = calibration.with_risk(out.drop("risk"), saved)
    assert again.join(out.select("record_id", F.col("risk").alias("first")), "record_id").where("risk != first").count() == 0
