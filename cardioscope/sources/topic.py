"""The record topic: Kafka, or a folder of Parquet files in Kafka's record layout.

Production reads and writes Kafka through Spark's ``kafka`` source and sink.
The same jobs run on a *topic folder*: Parquet files whose columns are the
Kafka record layout (key, value, topic, partition, offset, timestamp), which
is how a topic dump is kept on shared storage and how the jobs are tested.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cardioscope.functions.json_codec import decode_answers, encode_answers
from cardioscope.schema import ANSWERS, TOPIC_SCHEMA

RECORD_TOPIC = "survey-records"


@dataclass
class TopicSource:
    """Where the record topic lives.

    Either Kafka (``bootstrap_servers`` and ``topic``, plus any extra Kafka
    options), or a topic folder (``path``, optionally restricted to file
    names matching ``file_glob``).
    """

    path: str | None = None
    file_glob: str | None = None
    bootstrap_servers: str | None = None
    topic: str = RECORD_TOPIC
    options: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None

    def _folder_reader(self, reader):
        reader = reader.schema(TOPIC_SCHEMA)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole topic as a batch DataFrame, earliest to latest offsets."""
        if self.bootstrap_servers:
            return (spark.read.format("kafka")
                    .option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.topic)
                    .option("startingOffsets", "earliest")
                    .option("endingOffsets", "latest")
                    .options(**self.options).load())
        return self._folder_reader(spark.read).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream from the earliest offset."""
        if self.bootstrap_servers:
            return (spark.readStream.format("kafka")
                    .option("kafka.bootstrap.servers", self.bootstrap_servers)
                    .option("subscribe", self.topic)
                    .option("startingOffsets", "earliest")
                    .options(**self.options).load())
        reader = self._folder_reader(spark.readStream)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path)


def decode_topic(messages: DataFrame, object_flag: bool = False) -> DataFrame:
    """Typed rows of a topic (batch or stream): position columns plus the 19 answers.

    Adds ``payload_record_id``, ``payload_collected_at`` and, with ``object_flag``, ``is_object``
    (see ``decode_answers``).
    """
    keep = [c for c in ("partition", "offset", "timestamp") if c in messages.columns]
    return decode_answers(messages.select(*keep, "value"), "value", object_flag).drop("value")


def first_offsets(messages: DataFrame, k: int) -> DataFrame:
    """The k smallest offsets of every partition (all of them when fewer).

    The per-partition limit runs before the shuffle, so a hot partition
    costs no more than a cold one.
    """
    w = Window.partitionBy("partition").orderBy(F.col("offset").asc())
    return messages.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def topic_range(messages: DataFrame, k: int = 7) -> DataFrame:
    """Bounded read: per partition, offsets first .. first + k - 1, decoded."""
    decoded = decode_topic(first_offsets(messages, k))
    return decoded.select("partition", "offset", "timestamp", *ANSWERS)


def kafka_range_options(ending: dict[int, int], topic: str = RECORD_TOPIC) -> dict[str, str]:
    """Kafka batch options reading from the earliest offset up to exclusive ends."""
    import json

    return {
        "startingOffsets": "earliest",
        "endingOffsets": json.dumps({topic: {str(p): int(o) for p, o in ending.items()}}),
    }


def as_messages(records: DataFrame, key_col: str | None = None) -> DataFrame:
    """One unkeyed JSON message per record: (record_id, value) with the 19 wire fields."""
    cols = [F.col("record_id")] if "record_id" in records.columns else []
    out = records.select(*cols, encode_answers().alias("value"))
    if key_col:
        out = out.withColumn("key", F.col(key_col).cast("string"))
    return out


def publish(messages: DataFrame, target: TopicSource) -> int:
    """Send each message value to the topic and return how many were sent.

    ``messages`` needs a ``value`` column.  Kafka assigns partitions and
    offsets itself; a topic folder numbers them as in ``write_topic_folder``.
    Messages are counted while they are sent, so none are kept: as text they
    take many times the space of the table they come from.
    """
    sent = Observation()
    messages = messages.observe(sent, F.count(F.lit(1)).alias("messages"))
    if target.bootstrap_servers:
        (messages.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", target.bootstrap_servers)
         .option("topic", target.topic)
         .options(**target.options).save())
    else:
        write_topic_folder(messages, target.path, target.topic)
    return sent.get["messages"]


def write_topic_folder(messages: DataFrame, path: str, topic: str = RECORD_TOPIC) -> None:
    """Append messages to a topic folder in the Kafka record layout.

    Like a producer writing to a multi-partition topic, each Spark partition
    of ``messages`` becomes one new topic partition, numbered after those
    already in the folder, with consecutive offsets from 0 in row order.
    Numbering is per task, so nothing is funnelled through one task; callers
    that want a single ordered partition coalesce to one partition first.
    """
    spark = messages.sparkSession
    first_partition = 0
    try:
        existing = spark.read.schema(TOPIC_SCHEMA).parquet(path)
        last = existing.agg(F.max("partition")).collect()[0][0]
        first_partition = 0 if last is None else last + 1
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    pid = F.spark_partition_id()
    (messages.select(
        F.col("key").cast("binary").alias("key") if "key" in messages.columns
        else F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (pid + F.lit(first_partition)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    ).write.mode("append").parquet(path))
