"""Streaming jobs over the record topic.

All jobs read the topic from its earliest offset, decode messages with the
batch decoder, and write through checkpointed sinks, so a restart continues
where the last committed micro-batch ended:

* file sinks (Parquet) are exactly-once through their commit log;
* ``foreachBatch`` writers store each micro-batch under its batch id with
  overwrite, so a replayed batch replaces its own output instead of adding
  to it.

Each ``start_*`` function returns the running ``StreamingQuery``; the
``run_*`` helpers drive one to the end of the available input (for batch
back-fills and tests) with the ``availableNow`` trigger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardioscope.functions.columns import bmi_age_ratio
from cardioscope.operators.cleaning import BMI_HIGH, BMI_LOW, drop_incomplete
from cardioscope.operators.encoding import Preparation
from cardioscope.operators.models import score
from cardioscope.operators.summaries import ADDITIVE_MEASURES, additive_measures
from cardioscope.schema import ANSWERS, FACETS, LABEL
from cardioscope.session import path_exists
from cardioscope.sources.topic import TopicSource, decode_topic

PREVIEW_COLUMNS = ["general_health", "age_category", "bmi", "heart_disease", "predicted_heart_disease"]
#: Stores that are folders of files; any other one is a table or collection with its own name.
FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro"}
REFRESH_EVERY = "5 seconds"


@dataclass
class StreamPaths:
    """Output folder and checkpoint folder of one streaming job."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(output=f"{folder}/output", checkpoint=f"{folder}/checkpoint")


def with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def run_for(query: StreamingQuery, seconds: float) -> StreamingQuery:
    """Let a running query work for ``seconds`` (or until it ends), then stop it."""
    query.awaitTermination(seconds)
    query.stop()
    return query


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Process everything available now, then stop the query."""
    query.processAllAvailable()
    query.stop()
    return query


def decoded_stream(spark: SparkSession, source: TopicSource, object_flag: bool = False) -> DataFrame:
    """The topic as typed rows: partition, offset, timestamp, payload record id, answers."""
    return decode_topic(source.read_stream(spark), object_flag)


def clean_decoded(decoded: DataFrame) -> DataFrame:
    """Complete answers and plausible BMI, plus the BMI-to-age ratio (batch or stream)."""
    kept = drop_incomplete(decoded).where(
        (F.col("bmi") > F.lit(BMI_LOW)) & (F.col("bmi") < F.lit(BMI_HIGH)))
    return kept.withColumn("bmi_age_ratio", bmi_age_ratio())


class BatchWriter:
    """``foreachBatch`` callback: skip empty batches, preview, store idempotently.

    The batch is persisted once for the preview and the store.  In a folder it
    is written under ``batch_id=<id>`` with overwrite, so a replayed
    micro-batch leaves exactly one copy; the first batch is written even if
    empty, so the store always has its columns.  To any other store, named by
    ``store_options``, it is appended; keyed by partition and offset there, a
    replay is an upsert.
    """

    def __init__(self, store_path: str | None, preview_columns: list[str] | None = None,
                 preview_rows: int = 10, store_format: str = "parquet",
                 store_options: dict | None = None):
        self.store_path = store_path
        self.preview_columns = preview_columns
        self.preview_rows = preview_rows
        self.store_format = store_format
        self.store_options = store_options or {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            empty = batch.isEmpty()
            if empty and batch_id > 0:
                return
            if self.preview_rows and not empty:
                cols = self.preview_columns or batch.columns
                batch.select(*cols).show(self.preview_rows, truncate=False)
            if self.store_path is not None:
                writer = batch.write.format(self.store_format).options(**self.store_options)
                if self.store_format in FILE_FORMATS:
                    writer.mode("overwrite").save(f"{self.store_path}/batch_id={batch_id}")
                else:
                    writer.mode("append").save()
        finally:
            batch.unpersist()


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Everything a ``BatchWriter`` stored (without the batch id column)."""
    return spark.read.parquet(path).drop("batch_id")


def start_decode_preview(spark: SparkSession, source: TopicSource, paths: StreamPaths,
                         trigger: str | None = None, preview_rows: int = 20) -> StreamingQuery:
    """Decode the topic under the 19-field schema; preview and store each batch."""
    rows = decoded_stream(spark, source).select("partition", "offset", *ANSWERS)
    writer = BatchWriter(paths.output, preview_rows=preview_rows)
    return with_trigger(rows.writeStream.foreachBatch(writer)
                    .option("checkpointLocation", paths.checkpoint), trigger).start()


def start_prepare(spark: SparkSession, source: TopicSource, paths: StreamPaths,
                  trigger: str | None = None) -> StreamingQuery:
    """Clean each micro-batch of decoded messages and add the BMI-to-age ratio."""
    rows = clean_decoded(decoded_stream(spark, source)).select(
        "partition", "offset", *ANSWERS, "bmi_age_ratio")
    writer = BatchWriter(paths.output, preview_rows=0)
    return with_trigger(rows.writeStream.foreachBatch(writer)
                    .option("checkpointLocation", paths.checkpoint), trigger).start()


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per record id: the copy with the earliest timestamp, partition and offset."""
    columns = [name for name in rows.columns if name != "record_id"]
    return (rows.groupBy("record_id")
            .agg(F.min_by(F.struct(*columns), F.struct("timestamp", "partition", "offset")).alias("copy"))
            .select("record_id", *(f"copy.{name}" for name in columns)))


def start_distinct_records(spark: SparkSession, source: TopicSource, paths: StreamPaths,
                           trigger: str | None = None) -> StreamingQuery:
    """Store the earliest copy of each payload record id of every micro-batch.

    A retry, or a message of a partition that is read later, may come in
    another batch, however late: ``read_distinct_records`` settles these, so no
    message is dropped for its age and no state is kept between batches.
    """
    rows = (
        decoded_stream(spark, source)
        .where(F.col("payload_record_id").isNotNull())
        .withColumnRenamed("payload_record_id", "record_id")
        .select("record_id", "partition", "offset", "timestamp", *ANSWERS)
    )
    writer = BatchWriter(paths.output, preview_rows=0)
    return with_trigger(rows.writeStream.foreachBatch(lambda batch, number: writer(earliest_copies(batch), number))
                    .option("checkpointLocation", paths.checkpoint), trigger).start()


def read_distinct_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record id over all stored batches."""
    return earliest_copies(read_store(spark, path))


def start_scoring(spark: SparkSession, source: TopicSource, preparation: Preparation, forest,
                  paths: StreamPaths, trigger: str | None = None, preview_rows: int = 10,
                  store_format: str = "parquet", store_options: dict | None = None) -> StreamingQuery:
    """Score the stream with saved models; append each scored batch to a store.

    The models are applied to the streaming frame itself (no refit); every
    micro-batch is previewed (ten rows of five columns) and written to the
    prediction store.
    """
    cleaned = clean_decoded(decoded_stream(spark, source)).withColumnRenamed(
        "payload_record_id", "record_id")
    scored = score(forest, preparation.transform(cleaned))
    rows = scored.select(
        "partition", "offset", "record_id", *ANSWERS, "bmi_age_ratio", "prediction", "p_yes",
        F.col("prediction").alias("predicted_heart_disease"))
    writer = BatchWriter(paths.output, PREVIEW_COLUMNS, preview_rows, store_format, store_options)
    return with_trigger(rows.writeStream.foreachBatch(writer)
                    .option("checkpointLocation", paths.checkpoint), trigger).start()


def live_rows(decoded: DataFrame) -> DataFrame:
    """Stream rows admitted to the live table: every message holding a JSON object."""
    return decoded.where(F.col("is_object")).select(
        F.lit("stream").alias("source"),
        F.col("payload_record_id").alias("record_id"),
        F.lit(None).cast("string").alias("site_code"),
        F.col("timestamp").alias("arrived_at"),
        "partition", "offset", *ANSWERS,
    )


def history_rows(records: DataFrame) -> DataFrame:
    return records.select(
        F.lit("history").alias("source"), "record_id", "site_code", "arrived_at",
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        *ANSWERS,
    )


@dataclass
class LiveTable:
    """The history, read where it lies, plus stream arrivals appended by a file sink."""

    folder: str
    records: DataFrame

    @property
    def stream_paths(self) -> StreamPaths:
        return StreamPaths(output=f"{self.folder}/stream", checkpoint=f"{self.folder}/checkpoint")

    def start(self, source: TopicSource, trigger: str | None = None) -> StreamingQuery:
        rows = live_rows(decoded_stream(self.records.sparkSession, source, object_flag=True))
        paths = self.stream_paths
        return with_trigger(rows.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", paths.checkpoint), trigger).start(paths.output)

    def arrivals(self) -> DataFrame:
        """The stream rows appended so far."""
        spark, history = self.records.sparkSession, history_rows(self.records)
        if not path_exists(spark, self.stream_paths.output):
            return history.limit(0)
        return spark.read.schema(history.schema).parquet(self.stream_paths.output)

    def read(self) -> DataFrame:
        return history_rows(self.records).unionByName(self.arrivals())


SUMMARY_KEYS = [*FACETS, LABEL]


SUMMARY_MEASURES = ADDITIVE_MEASURES


def start_live_summaries(spark: SparkSession, source: TopicSource, paths: StreamPaths,
                         trigger: str | None = REFRESH_EVERY) -> StreamingQuery:
    """Running counts and sums per facet combination and answer over the stream.

    A stateful aggregation in update mode: each refresh stores the changed
    combinations with their running totals under its batch id.  State is
    bounded by the number of combinations, not by the number of messages.
    """
    rows = live_rows(decoded_stream(spark, source, object_flag=True))
    agg = rows.groupBy(*SUMMARY_KEYS).agg(*additive_measures())
    writer = BatchWriter(paths.output, preview_rows=0)
    return with_trigger(agg.writeStream.outputMode("update").foreachBatch(writer)
                    .option("checkpointLocation", paths.checkpoint), trigger).start()


def merge_summaries(history: DataFrame, stream_state: DataFrame | None) -> DataFrame:
    """History totals plus the latest stream totals of each combination."""
    hist = history.groupBy(*SUMMARY_KEYS).agg(*additive_measures())
    if stream_state is None:
        return hist
    latest = (
        stream_state.groupBy(*SUMMARY_KEYS)
        .agg(F.max_by(F.struct(*SUMMARY_MEASURES), F.col("batch_id")).alias("m"))
        .select(*SUMMARY_KEYS, *[F.col(f"m.{c}").alias(c) for c in SUMMARY_MEASURES])
    )
    both = hist.unionByName(latest)
    return both.groupBy(*SUMMARY_KEYS).agg(
        *[F.sum(c).cast("double" if c.endswith("_sum") else "long").alias(c) for c in SUMMARY_MEASURES])
