"""Topic jobs: decode, clean, de-duplicate, score and summarise the record stream,
publish records as messages, and the send-and-read demo.

Each job reads the record topic (here the ``record_messages`` topic dump in
the tables folder), runs its streaming query to the end of the available
input, and returns what the query's sink holds.  Sinks and checkpoints live
in fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.operators import cohorts
from cardioscope.operators.evaluation import weekly_quality
from cardioscope.plans import dashboard, serving
from cardioscope.schema import ANSWERS
from cardioscope.session import job_dir, materialize, path_exists, read_table, table_path, warehouse_name
from cardioscope.sources.records import read_survey_records
from cardioscope.sources.topic import (
    RECORD_TOPIC, TopicSource, as_messages, decode_topic, publish, topic_range,
)
from cardioscope.streaming import jobs
from cardioscope.streaming.live_dashboard import LiveDashboard
from cardioscope.streaming.prediction_store import PredictionStore

MESSAGES_TABLE = "record_messages"


# Reference SQL: the demo reads back the first seven of the first twenty
# records by id, with the values they were sent with.
DEMO_SEND_AND_READ_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY record_id) - 1 AS BIGINT) AS "offset", {", ".join(ANSWERS)}
FROM survey_records QUALIFY "offset" <= 6"""


def record_topic(tables_dir: str) -> TopicSource:
    """The record topic dump kept in the tables folder, as one Parquet file or a folder of them.

    A stream takes a single file only by a pattern, so the last letter is one.
    """
    path = table_path(tables_dir, MESSAGES_TABLE)
    return TopicSource(path=f"{path[:-1]}[{path[-1]}]")


def _finish(query) -> None:
    jobs.run_to_end(query)


def stream_decode_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded, as stored by the preview stream."""
    paths = jobs.StreamPaths.under(job_dir(spark, "decode_preview", fresh=True))
    _finish(jobs.start_decode_preview(spark, record_topic(tables_dir), paths))
    return jobs.read_store(spark, paths.output)


def stream_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned decoded messages with the BMI-to-age ratio, as streamed."""
    paths = jobs.StreamPaths.under(job_dir(spark, "prepare", fresh=True))
    _finish(jobs.start_prepare(spark, record_topic(tables_dir), paths))
    return jobs.read_store(spark, paths.output)


def stream_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One streamed message per payload record id (retries dropped)."""
    paths = jobs.StreamPaths.under(job_dir(spark, "distinct_records", fresh=True))
    _finish(jobs.start_distinct_records(spark, record_topic(tables_dir), paths))
    return jobs.read_distinct_records(spark, paths.output)


def stream_score_records(spark: SparkSession, tables_dir: str, model_folder: str | None = None) -> DataFrame:
    """Score the whole topic with the saved models (see ``serving.served_models``)."""
    preparation, forest = serving.served_models(spark, tables_dir, model_folder)
    paths = jobs.StreamPaths.under(job_dir(spark, "scored_stream", fresh=True))
    _finish(jobs.start_scoring(spark, record_topic(tables_dir), preparation, forest, paths))
    return jobs.read_store(spark, paths.output)


def caught_up_predictions(spark: SparkSession, tables_dir: str, model_folder: str | None = None,
                          name: str | None = None) -> PredictionStore:
    """The named prediction store, with everything that the topic has now."""
    preparation, forest = serving.served_models(spark, tables_dir, model_folder)
    name = name or warehouse_name("record_predictions", tables_dir)
    store = PredictionStore(spark, name, job_dir(spark, f"stores/{name}"))
    _finish(store.start(record_topic(tables_dir), preparation, forest))
    return store


def live_prediction_store(spark: SparkSession, tables_dir: str, model_folder: str | None = None,
                          name: str | None = None) -> DataFrame:
    """One current prediction per record of the topic, kept in the named store across runs."""
    return caught_up_predictions(spark, tables_dir, model_folder, name).read()


def live_model_quality(spark: SparkSession, tables_dir: str, model_folder: str | None = None,
                       name: str | None = None) -> DataFrame:
    """How well the models in use recognise heart disease in live records, week by week.

    Reads the current prediction of every record, so records that arrive late
    and corrections also change the weeks that were reported before.
    """
    store = caught_up_predictions(spark, tables_dir, model_folder, name)
    return weekly_quality(store.read(answer_times=True))


def caught_up_table(spark: SparkSession, tables_dir: str) -> jobs.LiveTable:
    """A live table that holds everything the topic has now."""
    table = jobs.LiveTable(job_dir(spark, "live_table", fresh=True), read_survey_records(spark, tables_dir))
    _finish(table.start(record_topic(tables_dir)))
    return table


def live_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History plus every streamed JSON-object message, aligned by name."""
    return caught_up_table(spark, tables_dir).read()


def live_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History totals plus running stream totals, refreshed every five seconds."""
    paths = jobs.StreamPaths.under(job_dir(spark, "live_summaries", fresh=True))
    _finish(jobs.start_live_summaries(spark, record_topic(tables_dir), paths))
    history = jobs.history_rows(read_survey_records(spark, tables_dir))
    state = spark.read.parquet(paths.output) if path_exists(spark, paths.output) else None
    return jobs.merge_summaries(history, state)


def dashboard_refresh(spark: SparkSession, tables_dir: str, filter_id: int | None = None,
                      folder: str | None = None) -> DataFrame:
    """One dashboard refresh over history plus the live topic.

    Starts the live dashboard on its five-second trigger, waits until the
    topic's current messages are counted, applies a saved selection (the
    smallest by default) and returns the four figures in long form
    (figure, age_category, heart_disease, rank, metric, value), written to
    the shared folder so the result no longer depends on the stream.  With the
    ``folder`` of an earlier refresh only what arrived since is read.
    """
    folder = folder or job_dir(spark, "dashboard", fresh=True)
    board = LiveDashboard(read_survey_records(spark, tables_dir), record_topic(tables_dir), folder).start()
    try:
        board.catch_up()
        selection = cohorts.selection_of(read_table(spark, tables_dir, "cohort_filters"), filter_id)
        return materialize(dashboard.figures_long(board.figures(selection)))
    finally:
        board.stop()


def topic_range_scan(spark: SparkSession, tables_dir: str, k: int = 7) -> DataFrame:
    """The first k messages of every topic partition, decoded."""
    return topic_range(record_topic(tables_dir).read(spark), k)


def publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send every record as one JSON message to a topic folder; return the messages.

    The number of messages sent is checked against the number of records.
    """
    records = read_survey_records(spark, tables_dir)
    messages = as_messages(records)
    target = TopicSource(path=f"{job_dir(spark, 'published_topic', fresh=True)}/{RECORD_TOPIC}")
    sent = publish(messages, target)
    written = target.read(spark).count()
    if written != sent:
        raise RuntimeError(f"sent {sent} messages but the topic holds {written}")
    return messages


def demo_send_and_read(spark: SparkSession, tables_dir: str, n_send: int = 20,
                       last_offset: int = 6) -> DataFrame:
    """Publish the first records to a fresh one-partition topic and read them back."""
    first = read_survey_records(spark, tables_dir).orderBy("record_id").limit(n_send)
    messages = as_messages(first).coalesce(1)
    topic = TopicSource(path=f"{job_dir(spark, 'demo_topic', fresh=True)}/{RECORD_TOPIC}")
    publish(messages, topic)
    read_back = topic.read(spark).where(F.col("offset") <= F.lit(last_offset))
    return decode_topic(read_back).select("offset", *ANSWERS)
