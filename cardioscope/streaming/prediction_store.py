"""The current prediction of every record on the topic, in a store that outlives the stream.

The store is a Parquet table partitioned by a hash of the record id.  A
micro-batch is merged with the partitions that its records fall into, the latest
message of each record wins, and only these partitions are rewritten.  Merging
the same messages again, or in another order, gives the same rows, so a batch
that is repeated after a crash does no harm.

Merged partitions are first written beside the store, under the batch's number.
If the job dies while the partitions are being replaced, the repeated batch
finds them there and replaces the partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardioscope.operators.encoding import Preparation
from cardioscope.operators.models import score
from cardioscope.session import path_exists
from cardioscope.sources.sinks import ensure_table
from cardioscope.sources.topic import TopicSource
from cardioscope.streaming import jobs

BUCKETS = 64
POSITION = ["timestamp", "partition", "offset"]
STORE_SCHEMA = (T.StructType().add("record_id", T.LongType()).add("partition", T.IntegerType()).add("offset", T.LongType())
                .add("timestamp", T.TimestampType()).add("heart_disease", T.StringType())
                .add("p_yes", T.DoubleType()).add("prediction", T.DoubleType()))
#: When the answers were given, beside the columns that readers get unless they ask for it.
ANSWERED_AT = "answered_at"
STORED_SCHEMA = T.StructType([*STORE_SCHEMA, T.StructField(ANSWERED_AT, T.TimestampType())])


def latest_messages(rows: DataFrame) -> DataFrame:
    """One row per record id: that of the latest message by timestamp, then partition, then offset."""
    others = [name for name in rows.columns if name != "record_id"]
    return (rows.groupBy("record_id").agg(F.max_by(F.struct(*others), F.struct(*POSITION)).alias("last"))
            .select("record_id", *(F.col(f"last.{name}").alias(name) for name in others)).select(rows.columns))


class PredictionStore:
    """A table ``name`` at ``folder``, with one row per record."""

    def __init__(self, spark: SparkSession, name: str, folder: str, buckets: int = BUCKETS) -> None:
        self.spark, self.name, self.folder, self.buckets = spark, name, folder, buckets
        self.rows_path = f"{folder}/rows"

    def _ensure_table(self) -> None:
        schema = T.StructType([*STORED_SCHEMA, T.StructField("bucket", T.IntegerType())])
        ensure_table(self.spark, self.name, schema, self.rows_path, ["bucket"])

    def read(self, answer_times: bool = False) -> DataFrame:
        """One row per record; with ``answer_times`` also when its answers were given."""
        self._ensure_table()
        return self.spark.table(self.name).select((STORED_SCHEMA if answer_times else STORE_SCHEMA).names)

    def merge(self, scored: DataFrame, batch_id: int) -> None:
        """Put scored messages (columns of the store) into the store.

        Where ``answered_at`` is null or absent, the message's own time stands for it.
        """
        merged_path = f"{self.folder}/merged/batch_id={batch_id}"
        if not path_exists(self.spark, f"{merged_path}/_SUCCESS"):
            self._merged(scored).write.mode("overwrite").parquet(merged_path)
        merged = self.spark.read.parquet(merged_path)
        (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.rows_path))
        self._ensure_table()
        self.spark.catalog.refreshTable(self.name)

    def _merged(self, scored: DataFrame) -> DataFrame:
        """The rows of every bucket that ``scored`` touches, as they are after the merge."""
        bucket = F.pmod(F.hash("record_id"), F.lit(self.buckets)).alias("bucket")
        answered = F.coalesce(ANSWERED_AT, "timestamp") if ANSWERED_AT in scored.columns else F.col("timestamp")
        new = latest_messages(scored.withColumn(ANSWERED_AT, answered).select(STORED_SCHEMA.names))
        touched = [row.bucket for row in new.select(bucket).distinct().collect()]
        self._ensure_table()
        stored = self.spark.table(self.name).where(F.col("bucket").isin(touched)).drop("bucket")
        return latest_messages(stored.unionByName(new)).select("*", bucket)

    def start(self, source: TopicSource, preparation: Preparation, forest, trigger: str | None = None) -> StreamingQuery:
        """Score the topic with saved models and keep the store current.

        Only the latest message of a record in a batch is scored.
        """
        kept = (jobs.clean_decoded(jobs.decoded_stream(self.spark, source)).where("payload_record_id is not null")
                .withColumnRenamed("payload_record_id", "record_id")
                .withColumn(ANSWERED_AT, F.try_to_timestamp("payload_collected_at")).drop("payload_collected_at"))

        def store(batch: DataFrame, batch_id: int) -> None:
            self.merge(score(forest, preparation.transform(latest_messages(batch))), batch_id)

        return jobs.with_trigger(kept.writeStream.foreachBatch(store)
                                 .option("checkpointLocation", f"{self.folder}/checkpoint"), trigger).start()
