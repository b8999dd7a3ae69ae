"""Exploration jobs over the raw and cleaned survey history.

The flagship question, "how many people in each age band have heart
disease?", is asked of cleaned records (``cleaned_age_class_counts``); the
exploration session asks the same of raw records through a SQL view
(``eda_sql_report``) together with an overview, label counts and mean BMI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardioscope.functions.columns import age_midpoint as midpoint_of, label_to_binary as label_code
from cardioscope.operators import cleaning, odds, ordering, summaries
from cardioscope.plans.sql_fragments import AGE_MIDPOINT_SQL, CLEANED_WHERE, RECORD_COLUMNS_SQL
from cardioscope.schema import AGE, LABEL
from cardioscope.sources.records import read_survey_records
from cardioscope.sources.sinks import write_parquet, write_table
from cardioscope.session import job_dir

RECORDS_VIEW = "survey_records"

# Spark SQL of the exploration session, asked of the registered view.
EDA_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS total,
       AVG(CASE WHEN NOT isnan(bmi) THEN bmi END) AS avg_bmi,
       MIN(CASE WHEN NOT isnan(bmi) THEN bmi END) AS min_bmi,
       MAX(CASE WHEN NOT isnan(bmi) THEN bmi END) AS max_bmi
FROM {RECORDS_VIEW}"""
EDA_CLASS_COUNTS_SQL = f"""
SELECT heart_disease, COUNT(*) AS n FROM {RECORDS_VIEW} GROUP BY heart_disease"""
EDA_MEAN_BY_CLASS_SQL = f"""
SELECT heart_disease, AVG(CASE WHEN NOT isnan(bmi) THEN bmi END) AS avg_bmi
FROM {RECORDS_VIEW} GROUP BY heart_disease"""
EDA_AGE_CLASS_COUNTS_SQL = f"""
SELECT age_category, heart_disease, n,
       CAST(ROW_NUMBER() OVER (ORDER BY age_category ASC NULLS FIRST,
                                        heart_disease ASC NULLS FIRST) AS INT) AS rank
FROM (SELECT age_category, heart_disease, COUNT(*) AS n
      FROM {RECORDS_VIEW} GROUP BY age_category, heart_disease) t"""

# Reference SQL (portable; checked against DuckDB) of the jobs below.
OVERVIEW_SQL = EDA_OVERVIEW_SQL
CLASS_COUNTS_SQL = EDA_CLASS_COUNTS_SQL
MEAN_BY_CLASS_SQL = EDA_MEAN_BY_CLASS_SQL
AGE_CLASS_COUNTS_RAW_SQL = EDA_AGE_CLASS_COUNTS_SQL
CLEANED_AGE_CLASS_COUNTS_SQL = f"""
SELECT age_category, heart_disease, n,
       CAST(ROW_NUMBER() OVER (ORDER BY age_category, heart_disease) AS INT) AS rank
FROM (SELECT age_category, heart_disease, COUNT(*) AS n
      FROM survey_records WHERE {CLEANED_WHERE}
      GROUP BY age_category, heart_disease) t"""
CATEGORY_FREQUENCY_SQL = """
SELECT age_category, n, CAST(ROW_NUMBER() OVER (ORDER BY age_category ASC NULLS LAST) AS INT) AS rank
FROM (SELECT age_category, COUNT(*) AS n FROM survey_records GROUP BY age_category) t"""
DROP_INCOMPLETE_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM survey_records
WHERE {CLEANED_WHERE.replace(" AND bmi > 10 AND bmi < 60", "")}"""
RANGE_FILTER_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM survey_records WHERE bmi > 10 AND bmi < 60"""
CLASS_FILTER_SQL = f"""
SELECT {RECORD_COLUMNS_SQL} FROM survey_records WHERE heart_disease = 'Yes'"""
AGE_MIDPOINT_QUERY_SQL = f"""
SELECT record_id, age_category, CAST({AGE_MIDPOINT_SQL} AS INT) AS age_midpoint FROM survey_records"""
LABEL_TO_BINARY_SQL = """
SELECT record_id, heart_disease,
       CAST(CASE WHEN heart_disease = 'Yes' THEN 1 WHEN heart_disease = 'No' THEN 0 END AS INT) AS label
FROM survey_records"""
HEAD_ROWS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, CAST(ROW_NUMBER() OVER (ORDER BY record_id) AS INT) AS rank
FROM survey_records QUALIFY rank <= 20"""
CLEANED_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}, bmi / {AGE_MIDPOINT_SQL} AS bmi_age_ratio
FROM survey_records WHERE {CLEANED_WHERE}"""
RISK_FACTOR_ODDS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (record_id) *, {AGE_MIDPOINT_SQL} AS m FROM survey_records
           WHERE {CLEANED_WHERE} AND heart_disease IN ('Yes', 'No')),
l AS (UNPIVOT r ON {", ".join(odds.FACTORS)} INTO NAME factor VALUE answer),
s AS (SELECT factor, m, COUNT(*)::DOUBLE AS t,
             COUNT(*) FILTER (WHERE answer = 'Yes' AND heart_disease = 'Yes')::DOUBLE AS a,
             COUNT(*) FILTER (WHERE answer = 'Yes' AND heart_disease = 'No')::DOUBLE AS b,
             COUNT(*) FILTER (WHERE answer = 'No' AND heart_disease = 'Yes')::DOUBLE AS c,
             COUNT(*) FILTER (WHERE answer = 'No' AND heart_disease = 'No')::DOUBLE AS d
      FROM l WHERE answer IN ('Yes', 'No') GROUP BY factor, m)
SELECT factor, CAST(SUM(t) AS BIGINT) AS n, SUM(a) * SUM(d) / NULLIF(SUM(b) * SUM(c), 0) AS crude_odds_ratio,
       SUM(a * d / t) / NULLIF(SUM(b * c / t), 0) AS adjusted_odds_ratio
FROM s GROUP BY factor"""
BOX_BY_CLASS_SQL = """
WITH v AS (
  SELECT heart_disease, bmi FROM survey_records
  WHERE heart_disease IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
), q AS (
  SELECT heart_disease, COUNT(*) AS n,
         quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.5) AS median,
         quantile_cont(bmi, 0.75) AS q3
  FROM v GROUP BY heart_disease
)
SELECT q.heart_disease, q.n, q.q1, q.median, q.q3,
       MIN(CASE WHEN v.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS lower_whisker,
       MAX(CASE WHEN v.bmi <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.bmi < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.bmi > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v USING (heart_disease)
GROUP BY q.heart_disease, q.n, q.q1, q.median, q.q3"""
CORRELATION_MATRIX_SQL = """
WITH u AS (
  SELECT CASE WHEN NOT isnan(bmi) THEN bmi END AS bmi,
         CASE WHEN NOT isnan(alcohol_consumption) THEN alcohol_consumption END AS alcohol_consumption,
         CASE WHEN NOT isnan(fruit_consumption) THEN fruit_consumption END AS fruit_consumption,
         CASE WHEN NOT isnan(green_vegetables_consumption) THEN green_vegetables_consumption END
           AS green_vegetables_consumption,
         CASE WHEN NOT isnan(fried_potato_consumption) THEN fried_potato_consumption END
           AS fried_potato_consumption
  FROM survey_records
), l AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, * FROM u)
  ON bmi, alcohol_consumption, fruit_consumption, green_vegetables_consumption, fried_potato_consumption
  INTO NAME var VALUE val
)
SELECT a.var AS var_x, b.var AS var_y,
       CASE WHEN a.var = b.var THEN
              CASE WHEN stddev_samp(a.val) > 0 THEN 1.0 END
            WHEN stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0
              THEN greatest(-1.0, least(1.0, covar_samp(a.val, b.val)
                                   / (stddev_samp(a.val) * stddev_samp(b.val))))
       END AS corr
FROM l a JOIN l b USING (rid)
GROUP BY a.var, b.var"""


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw survey history under its declared schema."""
    return read_survey_records(spark, tables_dir)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned survey history with the BMI-to-age ratio."""
    return cleaning.clean_records(records(spark, tables_dir))


def cleaned_age_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per (age category, heart-disease answer), ranked in text order."""
    clean = cleaning.clean_records(records(spark, tables_dir), with_ratio=False)
    return summaries.pair_counts(clean, AGE, LABEL)


def run_exploration_session(spark: SparkSession, df: DataFrame,
                            view: str = RECORDS_VIEW) -> dict[str, DataFrame]:
    """Register the records as a SQL view and answer the four exploration questions."""
    df.createOrReplaceTempView(view)
    texts = {
        "overview": EDA_OVERVIEW_SQL, "class_counts": EDA_CLASS_COUNTS_SQL,
        "mean_by_class": EDA_MEAN_BY_CLASS_SQL, "age_class_counts": EDA_AGE_CLASS_COUNTS_SQL,
    }
    if view != RECORDS_VIEW:
        texts = {k: v.replace(RECORDS_VIEW, view) for k, v in texts.items()}
    return {name: spark.sql(text) for name, text in texts.items()}


def eda_sql_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exploration session over raw records; returns the age-by-class counts."""
    return run_exploration_session(spark, records(spark, tables_dir))["age_class_counts"]


def overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean, minimum and maximum BMI of the raw records."""
    return summaries.overview(records(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per exact heart-disease answer (null is a group)."""
    return summaries.class_counts(records(spark, tables_dir))


def mean_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean usable BMI per exact heart-disease answer."""
    return summaries.mean_by_class(records(spark, tables_dir))


def category_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per exact age category, in code-point order, null last."""
    return summaries.category_frequency(records(spark, tables_dir), AGE)


def box_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BMI box-plot figures per heart-disease answer over all raw records."""
    return summaries.box_summary(records(spark, tables_dir), [LABEL])


def approx_box_by_age_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based BMI quartiles per age category and answer, for very large inputs."""
    return summaries.approx_quartiles(records(spark, tables_dir), [AGE, LABEL])


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of BMI and the consumption columns."""
    return summaries.correlation_matrix(records(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with every answer present (NaN counts as missing)."""
    return cleaning.drop_incomplete(records(spark, tables_dir))


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with 10 < BMI < 60."""
    return cleaning.bmi_in_range(records(spark, tables_dir))


def class_filter(spark: SparkSession, tables_dir: str, value: str = "Yes") -> DataFrame:
    """Raw records whose heart-disease answer equals ``value`` exactly."""
    return cleaning.class_filter(records(spark, tables_dir), value)


def age_midpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's age category with the midpoint of its band."""
    return records(spark, tables_dir).select("record_id", AGE, midpoint_of(AGE).alias("age_midpoint"))


def label_to_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's heart-disease answer coded 1 / 0 / null."""
    return records(spark, tables_dir).select("record_id", LABEL, label_code(LABEL).alias("label"))


def head_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n records by record id, ranked."""
    return ordering.head_rows(records(spark, tables_dir), n)


def clean_and_store(df: DataFrame, parquet_path: str, database: str, table: str,
                    table_location: str | None = None) -> DataFrame:
    """Clean, add the ratio, overwrite a Parquet folder and a named table.

    Returns the stored rows, read back from the Parquet folder.
    """
    out = cleaning.clean_records(df)
    write_parquet(out, parquet_path)
    stored = df.sparkSession.read.parquet(parquet_path)
    write_table(stored, database, table, table_location)
    return stored


def clean_and_store_records(spark: SparkSession, tables_dir: str,
                            database: str = "default", table: str = "cleaned_survey_records") -> DataFrame:
    """Clean the survey history and store it as Parquet and as ``database.table``."""
    path = job_dir(spark, "cleaned_survey_records")
    location = job_dir(spark, f"tables/{database}/{table}")
    return clean_and_store(records(spark, tables_dir), path, database, table, location)


def risk_factor_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crude and age-adjusted odds ratio of heart disease for each yes/no risk factor, each record once."""
    return odds.factor_odds(cleaning.clean_records(records(spark, tables_dir), with_ratio=False).dropDuplicates(["record_id"]))
