"""The live dashboard against the same figures over all rows, through batches, merges and restarts."""

import pytest
from pyspark.sql import functions as F

from cardioscope.operators.cohorts import facet_filter, selection_of
from cardioscope.plans import dashboard, streams
from cardioscope.session import job_dir
from cardioscope.sources.records import read_survey_records
from cardioscope.sources.topic import TopicSource
from cardioscope.streaming import jobs
from cardioscope.streaming.live_dashboard import LiveDashboard


def cells(figures):
    """Every number of the figures, rounded, since sums may be added up in another order."""
    rows = dashboard.figures_long(figures).withColumn("value", F.round("value", 6)).collect()
    return sorted(map(str, rows))


@pytest.fixture
def topic(spark, small_tables_dir):
    """The record topic in seven files, which are read one by one."""
    folder = f"{job_dir(spark, 'dashboard_topic', fresh=True)}/topic"
    streams.record_topic(small_tables_dir).read(spark).repartition(7, "offset").write.parquet(folder)
    return TopicSource(path=folder, max_files_per_trigger=1)


def test_figures_equal_those_over_all_rows(spark, small_tables_dir, topic):
    records = read_survey_records(spark, small_tables_dir)
    table = jobs.LiveTable(job_dir(spark, "dashboard_rows", fresh=True), records)
    jobs.run_to_end(table.start(topic))
    folder = job_dir(spark, "dashboard_test", fresh=True)
    for run in range(2):
        # The second run finds nothing new and may not read the history again.
        board = LiveDashboard(records if run == 0 else records.limit(0), topic, folder, refresh="0 seconds", merge_after=3).start()
        board.catch_up()
        board.stop()
        assert int(board.merged.current()) == 6
        for selection in ({}, {"sex": ["Female"], "exercise": ["Yes", "No"]}, {"sex": ["nobody"]}):
            assert cells(board.figures(selection)) == cells(dashboard.figures(facet_filter(table.read(), selection)))
    board.add(jobs.history_rows(records).limit(0), 6)  # a repeated batch replaces its own rows
    assert board.reduced("totals").agg(F.sum("n")).first()[0] < table.read().count()


def test_refresh_uses_the_saved_selection(spark, small_tables_dir):
    got = streams.dashboard_refresh(spark, small_tables_dir).where("figure = 'class_share' and metric = 'n'")
    selection = selection_of(spark.read.parquet(f"{small_tables_dir}/cohort_filters.parquet"))
    rows = facet_filter(streams.live_table(spark, small_tables_dir), selection)
    assert got.agg(F.sum("value")).first()[0] == rows.where("heart_disease is not null").count()
