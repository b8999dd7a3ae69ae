"""The dashboard over an exported prediction report, with live records added to it.

A report holds fewer columns than the record history.  A facet that it lacks
selects nothing, for live rows too, and a measure that it lacks comes from the
live rows alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators import cohorts, evaluation
from cardioscope.operators.cleaning import clean_records
from cardioscope.operators.ordering import LATEST_COLUMNS
from cardioscope.plans import dashboard, streams, training
from cardioscope.schema import AGE, BMI, CONSUMPTION, FACETS, LABEL
from cardioscope.session import job_dir, materialize, read_table
from cardioscope.sources.records import read_report, read_survey_records, report_as_records
from cardioscope.sources.sinks import write_csv_report

FIGURE_COLUMNS = [
    "figure", AGE, LABEL, "rank", "n", "share", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers",
    "smoking_pct", "exercise_pct", *(f"avg_{short}" for _, short in CONSUMPTION),
]


def export_rule_report(records: DataFrame, path: str) -> None:
    """Write a prediction report of all labelled cleaned records, predicted by the age-and-smoking rule."""
    labelled = clean_records(records, with_ratio=False).where(F.col(LABEL).isin("Yes", "No"))
    predicted = labelled.withColumn("prediction", evaluation.threshold(training.age_smoking_score()))
    write_csv_report(training.prediction_report(predicted), path)


def report_figures(report: DataFrame, live: DataFrame, selection: dict[str, list[str]]) -> dict[str, DataFrame]:
    """The dashboard's four figures over the selected rows of a report and of the live stream.

    Live rows count as newer than those of the report, which carry no time.
    """
    history = report_as_records(report)
    known = {facet: values for facet, values in selection.items() if facet in history.columns}
    needed = dict.fromkeys([*FACETS, LABEL, BMI, *(column for column, _ in CONSUMPTION), *LATEST_COLUMNS])
    rows = history.unionByName(live, allowMissingColumns=True).select(*needed)
    return dashboard.figures(materialize(cohorts.facet_filter(rows, known)))


def report_dashboard(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> DataFrame:
    """Class shares, BMI boxes and risk profile of a saved selection over an exported report and live rows."""
    path = job_dir(spark, "rule_report", fresh=True)
    export_rule_report(read_survey_records(spark, tables_dir), path)
    selection = cohorts.selection_of(read_table(spark, tables_dir, "cohort_filters"), filter_id)
    figures = report_figures(read_report(spark, path), streams.caught_up_table(spark, tables_dir).arrivals(), selection)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  (figures[name].withColumn("figure", F.lit(name)) for name in ("class_share", "box_by_age_class", "risk_profile"))
                  ).select(FIGURE_COLUMNS)
