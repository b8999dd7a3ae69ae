"""Sinks and the dashboard history source: overwrite semantics and fallbacks."""

import pytest

from cardioscope.operators.cleaning import clean_records
from cardioscope.plans import exploration
from cardioscope.session import job_dir
from cardioscope.sources.records import history_or_records, read_survey_records
from cardioscope.sources.sinks import write_csv_report


def test_clean_and_store_twice_leaves_one_copy(spark, small_tables_dir):
    records = read_survey_records(spark, small_tables_dir)
    folder = job_dir(spark, "store_twice", fresh=True)
    for _ in range(2):
        stored = exploration.clean_and_store(records, f"{folder}/parquet", "default",
                                             "store_twice_test", f"{folder}/table")
    expected = clean_records(records)
    assert stored.count() == expected.count()
    assert spark.table("default.store_twice_test").count() == expected.count()
    assert spark.table("default.store_twice_test").exceptAll(expected).count() == 0


def test_missing_database_is_an_error(spark, small_tables_dir):
    records = read_survey_records(spark, small_tables_dir)
    folder = job_dir(spark, "no_database", fresh=True)
    with pytest.raises(ValueError):
        exploration.clean_and_store(records, f"{folder}/parquet", "no_such_database", "t")


def test_history_prefers_an_existing_report(spark, small_tables_dir):
    from pyspark.sql import functions as F

    from cardioscope.schema import REPORT_COLUMNS, WIRE_TO_COLUMN

    records = read_survey_records(spark, small_tables_dir)
    report = clean_records(records).select(
        *[F.col(WIRE_TO_COLUMN[w]).alias(w) for w in REPORT_COLUMNS],
        F.lit("No").alias("Predicted_Heart_Disease"))
    path = f"{job_dir(spark, 'history_report', fresh=True)}/report"
    write_csv_report(report, path)
    history = history_or_records(spark, path, records)
    assert history.columns == report.columns
    assert history.count() == report.count() and history.exceptAll(report).count() == 0
    missing = history_or_records(spark, f"{path}-missing", records)
    assert missing.count() == records.count()


def test_batches_are_appended_to_a_store_that_is_no_folder(spark, tmp_path):
    """A made-up store with a writer of its own: two batches arrive, an empty one adds nothing."""
    from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

    from cardioscope.streaming.jobs import BatchWriter

    class NotebookWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            import uuid

            with open(f"{self.options['shelf']}/{uuid.uuid4().hex}", "w") as page:
                page.writelines(f"{row.id}\n" for row in rows)
            return WriterCommitMessage()

    class Notebook(DataSource):
        @classmethod
        def name(cls):
            return "notebook"

        def writer(self, schema, overwrite):
            assert not overwrite
            return NotebookWriter(self.options)

    spark.dataSource.register(Notebook)
    writer = BatchWriter("unused", preview_rows=0, store_format="notebook", store_options={"shelf": str(tmp_path)})
    for number, batch in enumerate([spark.range(3), spark.range(0), spark.range(3, 7)]):
        writer(batch, number)
    assert sorted(int(line) for page in tmp_path.iterdir() for line in page.read_text().split()) == list(range(7))
