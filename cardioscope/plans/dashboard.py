"""Dashboard jobs: the four figures for a saved selection, and for all of them.

The dashboard shows, for the records matching the current facet selection,
a pie of heart-disease answers (``class_share``), a BMI box plot by age band
(``box_by_age_class``), risk-factor bars (``risk_profile``) and a scatter of
the latest arrivals (``latest_rows``).  Figures use the recorded answer,
never a prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators import cohorts, ordering, summaries
from cardioscope.plans.sql_fragments import RECORD_COLUMNS_SQL
from cardioscope.schema import AGE, FACETS, LABEL
from cardioscope.session import job_dir, read_table
from cardioscope.sources.records import history_or_records, read_survey_records

FILTER_MATCH_SQL = """(
  (f.age_category IS NULL OR len(f.age_category) = 0 OR list_contains(f.age_category, r.age_category))
  AND (f.sex IS NULL OR len(f.sex) = 0 OR list_contains(f.sex, r.sex))
  AND (f.general_health IS NULL OR len(f.general_health) = 0 OR list_contains(f.general_health, r.general_health))
  AND (f.smoking_history IS NULL OR len(f.smoking_history) = 0 OR list_contains(f.smoking_history, r.smoking_history))
  AND (f.exercise IS NULL OR len(f.exercise) = 0 OR list_contains(f.exercise, r.exercise))
  AND (f.skin_cancer IS NULL OR len(f.skin_cancer) = 0 OR list_contains(f.skin_cancer, r.skin_cancer))
  AND (f.other_cancer IS NULL OR len(f.other_cancer) = 0 OR list_contains(f.other_cancer, r.other_cancer))
  AND (f.depression IS NULL OR len(f.depression) = 0 OR list_contains(f.depression, r.depression))
  AND (f.diabetes IS NULL OR len(f.diabetes) = 0 OR list_contains(f.diabetes, r.diabetes))
  AND (f.arthritis IS NULL OR len(f.arthritis) = 0 OR list_contains(f.arthritis, r.arthritis)))"""
# Reference SQL: records matching the saved selection with the smallest id.
FACET_FILTER_SQL = f"""
SELECT {", ".join("r." + c for c in RECORD_COLUMNS_SQL.split(", "))}
FROM survey_records r, (SELECT * FROM cohort_filters ORDER BY filter_id LIMIT 1) f
WHERE {FILTER_MATCH_SQL}"""
COHORT_MATCHES_SQL = f"""
SELECT f.filter_id, r.* FROM survey_records r JOIN cohort_filters f ON {FILTER_MATCH_SQL}"""
COHORT_CLASS_SHARE_SQL = f"""
SELECT filter_id, heart_disease, n, n / SUM(n) OVER (PARTITION BY filter_id) AS share,
       CAST(ROW_NUMBER() OVER (PARTITION BY filter_id ORDER BY n DESC, heart_disease) AS INT) AS rank
FROM (SELECT filter_id, heart_disease, COUNT(*) AS n FROM ({COHORT_MATCHES_SQL}) m
      WHERE heart_disease IS NOT NULL GROUP BY filter_id, heart_disease) t"""
COHORT_RISK_PROFILE_SQL = f"""
SELECT filter_id, heart_disease, COUNT(*) AS n,
       100.0 * COUNT(*) FILTER (WHERE smoking_history = 'Yes') / COUNT(*) AS smoking_pct,
       100.0 * COUNT(*) FILTER (WHERE exercise = 'Yes') / COUNT(*) AS exercise_pct,
       AVG(alcohol_consumption) FILTER (WHERE NOT isnan(alcohol_consumption)) AS avg_alcohol,
       AVG(fruit_consumption) FILTER (WHERE NOT isnan(fruit_consumption)) AS avg_fruit,
       AVG(green_vegetables_consumption) FILTER (WHERE NOT isnan(green_vegetables_consumption))
         AS avg_green_vegetables,
       AVG(fried_potato_consumption) FILTER (WHERE NOT isnan(fried_potato_consumption)) AS avg_fried_potato
FROM ({COHORT_MATCHES_SQL}) m WHERE heart_disease IS NOT NULL
GROUP BY filter_id, heart_disease"""
COHORT_LATEST_ROWS_SQL = f"""
SELECT filter_id, rank, record_id, arrived_at, bmi, alcohol_consumption, heart_disease,
       general_health, sex
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY filter_id
                                         ORDER BY arrived_at DESC, record_id DESC) AS INT) AS rank
      FROM ({COHORT_MATCHES_SQL}) m) t
WHERE rank <= 50"""
CLASS_SHARE_SQL = """
SELECT heart_disease, n, n / SUM(n) OVER () AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, heart_disease) AS INT) AS rank
FROM (SELECT heart_disease, COUNT(*) AS n FROM survey_records
      WHERE heart_disease IS NOT NULL GROUP BY heart_disease) t"""
RISK_PROFILE_SQL = """
SELECT heart_disease, COUNT(*) AS n,
       100.0 * COUNT(*) FILTER (WHERE smoking_history = 'Yes') / COUNT(*) AS smoking_pct,
       100.0 * COUNT(*) FILTER (WHERE exercise = 'Yes') / COUNT(*) AS exercise_pct,
       AVG(alcohol_consumption) FILTER (WHERE NOT isnan(alcohol_consumption)) AS avg_alcohol,
       AVG(fruit_consumption) FILTER (WHERE NOT isnan(fruit_consumption)) AS avg_fruit,
       AVG(green_vegetables_consumption) FILTER (WHERE NOT isnan(green_vegetables_consumption))
         AS avg_green_vegetables,
       AVG(fried_potato_consumption) FILTER (WHERE NOT isnan(fried_potato_consumption)) AS avg_fried_potato
FROM survey_records WHERE heart_disease IS NOT NULL GROUP BY heart_disease"""
LATEST_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY arrived_at DESC, record_id DESC) AS INT) AS rank,
       record_id, arrived_at, bmi, alcohol_consumption, heart_disease, general_health, sex
FROM survey_records QUALIFY rank <= 50"""
FACET_VALUES_SQL = "\nUNION\n".join(
    f"SELECT '{f}' AS facet, {f} AS value FROM survey_records" for f in FACETS)
BOX_BY_AGE_CLASS_SQL = """
WITH v AS (
  SELECT age_category, heart_disease, bmi FROM survey_records
  WHERE age_category IS NOT NULL AND heart_disease IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
), q AS (
  SELECT age_category, heart_disease, COUNT(*) AS n,
         quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.5) AS median,
         quantile_cont(bmi, 0.75) AS q3
  FROM v GROUP BY age_category, heart_disease
)
SELECT q.age_category, q.heart_disease, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN v.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS lower_whisker,
       MAX(CASE WHEN v.bmi <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.bmi < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.bmi > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (age_category, heart_disease)
GROUP BY q.age_category, q.heart_disease, q.n, q.q1, q.median, q.q3"""
COHORT_BOX_BY_AGE_CLASS_SQL = f"""
WITH v AS (
  SELECT filter_id, age_category, heart_disease, bmi FROM ({COHORT_MATCHES_SQL}) m
  WHERE age_category IS NOT NULL AND heart_disease IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
), q AS (
  SELECT filter_id, age_category, heart_disease, COUNT(*) AS n,
         quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.5) AS median,
         quantile_cont(bmi, 0.75) AS q3
  FROM v GROUP BY filter_id, age_category, heart_disease
)
SELECT q.filter_id, q.age_category, q.heart_disease, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN v.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS lower_whisker,
       MAX(CASE WHEN v.bmi <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.bmi < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.bmi > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (filter_id, age_category, heart_disease)
GROUP BY q.filter_id, q.age_category, q.heart_disease, q.n, q.q1, q.median, q.q3"""
FALLBACK_SCAN_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM survey_records"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_survey_records(spark, tables_dir)


def _filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_filters")


def selected_records(spark: SparkSession, tables_dir: str, filter_id: int | None = None,
                     default_smallest: bool = False) -> DataFrame:
    """Records matching a saved selection; all records when none is given."""
    records = _records(spark, tables_dir)
    if filter_id is None and not default_smallest:
        return records
    return cohorts.facet_filter(records, cohorts.selection_of(_filters(spark, tables_dir), filter_id))


def facet_filter(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> DataFrame:
    """Records matching one saved selection (the smallest id by default)."""
    return selected_records(spark, tables_dir, filter_id, default_smallest=True)


def class_share(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> DataFrame:
    """Pie figure: count and share per answer among the selected records."""
    return summaries.class_share(selected_records(spark, tables_dir, filter_id))


def risk_profile(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> DataFrame:
    """Bar figure: smokers, exercisers and mean consumption per answer."""
    return summaries.risk_profile(selected_records(spark, tables_dir, filter_id))


def latest_rows(spark: SparkSession, tables_dir: str, filter_id: int | None = None,
                n: int = 50) -> DataFrame:
    """Scatter figure: the latest selected records by arrival."""
    return ordering.latest_rows(selected_records(spark, tables_dir, filter_id), n)


def box_by_age_class(spark: SparkSession, tables_dir: str, filter_id: int | None = None) -> DataFrame:
    """Box figure: BMI per age band and answer among the selected records."""
    return summaries.box_summary(selected_records(spark, tables_dir, filter_id), [AGE, LABEL])


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each facet, for the selection menus."""
    return summaries.facet_values(_records(spark, tables_dir))


def cohort_class_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pie figure of every saved selection."""
    return cohorts.cohort_class_share(_records(spark, tables_dir), _filters(spark, tables_dir))


def cohort_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar figure of every saved selection."""
    return cohorts.cohort_risk_profile(_records(spark, tables_dir), _filters(spark, tables_dir))


def cohort_box_by_age_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The box-plot figure (BMI by age band and answer) of every saved selection."""
    return cohorts.cohort_box_summary(_records(spark, tables_dir), _filters(spark, tables_dir))


def cohort_latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scatter figure (latest 50 rows) of every saved selection."""
    return cohorts.cohort_latest_rows(_records(spark, tables_dir), _filters(spark, tables_dir))


def fallback_scan(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Dashboard history: the prediction report when present, else the raw records.

    Without a report path, a report folder that no job of this session has
    written is used, so the raw records are returned.
    """
    path = report_path or f"{job_dir(spark, 'dashboard', fresh=True)}/prediction_report"
    return history_or_records(spark, path, _records(spark, tables_dir))


def figures(selected: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's four figures over already-selected rows.

    Rows of a prediction report serve too, under their table names (see
    ``report_as_records``); they carry no arrival time, so they have no latest rows.
    """
    figs = {
        "class_share": summaries.class_share(selected),
        "box_by_age_class": summaries.box_summary(selected, [AGE, LABEL]),
        "risk_profile": summaries.risk_profile(selected),
    }
    if "arrived_at" in selected.columns:
        figs["latest_rows"] = ordering.latest_rows(selected, 50)
    return figs


def figures_long(figs: dict[str, DataFrame]) -> DataFrame:
    """The four figures in one long table: (figure, age_category, heart_disease,
    rank, metric, value), metrics as doubles (timestamps as epoch seconds)."""
    parts = []
    for name, df in figs.items():
        ident = [c for c in (AGE, LABEL, "rank") if c in df.columns]
        metrics = [c for c in df.columns if c not in ident]
        cells = F.array(*[
            F.struct(F.lit(m).alias("metric"),
                     F.col(m).cast("double").alias("value"))
            for m in metrics if dict(df.dtypes)[m] != "string"
        ])
        parts.append(df.select(
            F.lit(name).alias("figure"),
            (F.col(AGE) if AGE in df.columns else F.lit(None).cast("string")).alias(AGE),
            (F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("string")).alias(LABEL),
            (F.col("rank") if "rank" in df.columns else F.lit(None).cast("int")).alias("rank"),
            F.inline(cells),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
