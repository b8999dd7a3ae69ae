"""Model inputs: category codes, label codes, the 18-slot feature vector, scaling.

The category codes are a table (column, value, n, code).  They are ranked and
attached to records by Spark and never pass through the driver, so an answer
may hold any number of different texts.  A fitted ``Preparation`` (codes,
assembler, scaler) serves batch and streaming frames alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardioscope.functions.columns import label_to_binary
from cardioscope.schema import CATEGORICAL_FEATURES, FEATURE_SLOTS, LABEL
from cardioscope.session import materialize

FEATURES = "features"
SCALED = "scaled_features"


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, n) of the values that occur, nulls left out; one pass, written once."""
    return materialize(
        df.select(*columns)
        .unpivot([], columns, "column", "value")
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n")))


def codes_of(counts: DataFrame) -> DataFrame:
    """(column, value, n, code): codes from 0 by falling count, ties by value.

    The values are range-partitioned in code order and numbered within each
    partition; a partition's first code is the number of values before it.  A
    column with very many values is thus spread over many tasks.
    """
    order = [F.col("n").desc(), F.col("value").asc()]
    ranged = materialize(counts.repartitionByRange("column", *order).withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy("column", "part").count().select(
        "column", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("column", "part").orderBy(*order)) - 1
    return (ranged.withColumn("place", place).join(firsts, ["column", "part"])
            .select("column", "value", "n", (F.col("first") + F.col("place")).cast("double").alias("code")))


def category_codes(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The codes of every value of the categorical columns (see ``codes_of``)."""
    return codes_of(value_counts(df, columns or CATEGORICAL_FEATURES))


def attach_codes(df: DataFrame, codes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``<column>_idx`` per column; null and unseen values get the code after the last one."""
    sizes = {r["column"]: float(r["count"]) for r in codes.groupBy("column").count().collect()}
    for c in columns or CATEGORICAL_FEATURES:
        own = codes.where(F.col("column") == c).select(F.col("value").alias(f"_{c}"), F.col("code").alias(f"_{c}_code"))
        df = (df.join(own, F.col(c) == F.col(f"_{c}"), "left")
              .withColumn(f"{c}_idx", F.coalesce(f"_{c}_code", F.lit(sizes.get(c, 0.0))))
              .drop(f"_{c}", f"_{c}_code"))
    return df


@dataclass
class Preparation:
    """Fitted category codes, and the stages that make feature vectors of coded rows."""

    codes: DataFrame
    vectors: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.vectors.transform(attach_codes(df, self.codes))

    def save(self, folder: str) -> None:
        """Write codes and stages to ``folder``, which must not hold a preparation yet."""
        self.codes.write.parquet(f"{folder}/codes")
        self.vectors.save(f"{folder}/vectors")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preparation:
        return cls(spark.read.parquet(f"{folder}/codes"), PipelineModel.load(f"{folder}/vectors"))


def with_label(df: DataFrame, column: str = LABEL, name: str = "label") -> DataFrame:
    """Fixed label codes: 'No' is 0.0, 'Yes' is 1.0, anything else null."""
    return df.withColumn(name, label_to_binary(column, "double"))


def assembler(output: str = FEATURES) -> VectorAssembler:
    """The 18 slots in model order: codes of categories, numbers unchanged."""
    cols = [f"{c}_idx" if coded else c for c, coded in FEATURE_SLOTS]
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="keep")


def scaler(input_col: str = FEATURES, output: str = SCALED) -> StandardScaler:
    """Z-scores with the sample deviation; a constant slot scales to 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=True, withStd=True)


def fit_preparation(rows: DataFrame) -> Preparation:
    """Codes and scaler fitted on the same rows."""
    raw = unscaled_preparation(category_codes(rows))
    return with_scaler(raw, raw.transform(rows))[0]


def unscaled_preparation(codes: DataFrame) -> Preparation:
    """Codes and assembler only (inputs of models trained on raw features)."""
    return Preparation(materialize(codes), PipelineModel(stages=[assembler()]))


def with_scaler(raw: Preparation, transformed: DataFrame) -> tuple[Preparation, StandardScalerModel]:
    """``raw`` with a scaler fitted on rows that it has transformed, and the scaler."""
    scale = scaler().fit(transformed)
    return Preparation(raw.codes, PipelineModel(stages=[*raw.vectors.stages, scale])), scale


def as_arrays(df: DataFrame, *vector_cols: str) -> DataFrame:
    """Vector columns as array<double> (for storage, CSV and comparisons)."""
    return df.withColumns({c: vector_to_array(F.col(c)) for c in vector_cols})
