"""Uploaded lines and topic jobs against the batch rules they promise."""

import pytest
from pyspark.sql import functions as F

from cardioscope.plans import streams, uploads
from cardioscope.schema import ANSWERS
from cardioscope.session import job_dir, table_path
from cardioscope.sources.csv_upload import header_line, parse_upload_lines
from cardioscope.sources.topic import TopicSource, decode_topic, publish
from cardioscope.streaming import jobs


def test_parse_upload_lines_small(spark):
    head = header_line()
    # Made-up upload lines: BOM header, repeated header, CRLF, short, long and quoted rows.
    lines = [
        ("a.csv", 1, "\ufeff" + head), ("a.csv", 2, 'Good,Past year,Yes,No,No,No,No,"No, borderline",No,'
                                                 'Male,80+,170.0,70.0,24.2,No,1.0,2.0,3.0,4.0\r'),
        ("a.csv", 3, ""), ("a.csv", 4, head + "\r"), ("a.csv", 5, "Fair,NA,,Yes"),
        ("a.csv", 6, "Poor,x,y,z,a,b,c,d,e,f,g,nan,NA,abc,h,1,2,3,4,extra"),
        ("b.csv", 1, head), ("b.csv", 2, ' Good ,"say ""hi""",Yes'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    out = {(r.file_name, r.line_no): r for r in parse_upload_lines(df).collect()}
    assert sorted(out) == [("a.csv", 2), ("a.csv", 5), ("a.csv", 6), ("b.csv", 2)]
    a2 = out[("a.csv", 2)]
    assert a2.diabetes == "No, borderline" and a2.fried_potato_consumption == 4.0
    a5 = out[("a.csv", 5)]
    assert a5.checkup == "NA" and a5.exercise is None and a5.heart_disease == "Yes" and a5.bmi is None
    a6 = out[("a.csv", 6)]
    assert a6.height_cm is None and a6.weight_kg is None and a6.bmi is None and a6.fried_potato_consumption == 4.0
    b2 = out[("b.csv", 2)]
    assert b2.general_health == " Good " and b2.checkup == 'say "hi"'


def test_csv_scan_counts(spark, tables_dir):
    out = uploads.csv_scan(spark, tables_dir)
    assert out.select("file_name", "line_no").distinct().count() == out.count()


def _batch_decoded(spark, tables_dir, object_flag=False):
    return decode_topic(streams.record_topic(tables_dir).read(spark), object_flag)


def test_decode_preview_equals_batch_decode(spark, tables_dir):
    got = streams.stream_decode_preview(spark, tables_dir)
    expected = _batch_decoded(spark, tables_dir).select("partition", "offset", *ANSWERS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_prepare_equals_batch_rules_and_restart_adds_nothing(spark, tables_dir):
    from cardioscope.session import job_dir

    expected = jobs.clean_decoded(_batch_decoded(spark, tables_dir)).select(
        "partition", "offset", *ANSWERS, "bmi_age_ratio")
    paths = jobs.StreamPaths.under(job_dir(spark, "prepare_restart", fresh=True))
    source = streams.record_topic(tables_dir)
    for _ in range(2):
        q = jobs.start_prepare(spark, source, paths)
        q.processAllAvailable()
        q.stop()
    got = jobs.read_store(spark, paths.output)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_distinct_records_one_per_id(spark, tables_dir):
    got = streams.stream_distinct_records(spark, tables_dir)
    decoded = _batch_decoded(spark, tables_dir).where(F.col("payload_record_id").isNotNull())
    assert got.count() == decoded.select("payload_record_id").distinct().count()
    firsts = decoded.groupBy("payload_record_id").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("m"))
    joined = got.join(firsts, got.record_id == firsts.payload_record_id)
    assert joined.where((F.col("offset") != F.col("m.offset")) | (F.col("partition") != F.col("m.partition"))).count() == 0


def test_live_table_and_summaries(spark, tables_dir):
    live = streams.live_table(spark, tables_dir)
    history = spark.read.parquet(f"{tables_dir}/survey_records.parquet").count()
    objects = _batch_decoded(spark, tables_dir, True).where("is_object").count()
    assert live.count() == history + objects
    summary = streams.live_summaries(spark, tables_dir)
    assert summary.agg(F.sum("n")).first()[0] == history + objects


def test_topic_range_scan_first_seven(spark, tables_dir):
    out = streams.topic_range_scan(spark, tables_dir)
    parts = spark.read.parquet(f"{tables_dir}/record_messages.parquet").select("partition").distinct().count()
    assert out.count() == 7 * parts


def test_publish_and_demo_round_trip(spark, small_tables_dir):
    from cardioscope.sources.records import read_survey_records

    msgs = streams.publish_records(spark, small_tables_dir)
    records = read_survey_records(spark, small_tables_dir)
    assert msgs.count() == records.count()
    demo = streams.demo_send_and_read(spark, small_tables_dir).orderBy("offset").collect()
    first = records.orderBy("record_id").limit(7).collect()
    assert [r.offset for r in demo] == list(range(7))
    for got, src in zip(demo, first):
        for c in ANSWERS:
            a, b = got[c], src[c]
            assert a == b or (a != a and b != b), c


def test_publish_round_trip_every_record(spark, small_tables_dir):
    from cardioscope.functions.json_codec import decode_answers
    from cardioscope.sources.records import read_survey_records

    msgs = streams.publish_records(spark, small_tables_dir)
    back = decode_answers(msgs).select("record_id", *ANSWERS)
    source = read_survey_records(spark, small_tables_dir).select("record_id", *ANSWERS)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_live_jobs_restart_without_double_counting(spark, small_tables_dir):
    from cardioscope.session import job_dir
    from cardioscope.sources.records import read_survey_records

    source = streams.record_topic(small_tables_dir)
    records = read_survey_records(spark, small_tables_dir)

    table = jobs.LiveTable(job_dir(spark, "live_restart", fresh=True), records)
    for _ in range(2):
        jobs.run_to_end(table.start(source))
    once = streams.live_table(spark, small_tables_dir)
    assert table.read().count() == once.count()

    paths = jobs.StreamPaths.under(job_dir(spark, "summaries_restart", fresh=True))
    for _ in range(2):
        jobs.run_to_end(jobs.start_live_summaries(spark, source, paths, trigger=None))
    merged = jobs.merge_summaries(jobs.history_rows(records), spark.read.parquet(paths.output))
    assert merged.agg(F.sum("n")).first()[0] == once.count()


def test_topic_range_takes_k_smallest_offsets_per_partition(spark):
    from cardioscope.sources.topic import topic_range

    # Made-up topic records: partition 0 has 16 messages, partition 3 only 3.
    rows = [(b'{"BMI": 20.5}', p, o) for p, offs in ((0, range(5, 21)), (3, range(100, 103))) for o in offs]
    df = spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())
    got = sorted((r.partition, r.offset, r.bmi) for r in topic_range(df, 7).collect())
    assert got == [(0, o, 20.5) for o in range(5, 12)] + [(3, o, 20.5) for o in range(100, 103)]


def test_topic_folder_numbers_new_partitions_from_zero(spark):
    from cardioscope.session import job_dir
    from cardioscope.sources.topic import TopicSource, publish

    target = TopicSource(path=f"{job_dir(spark, 'topic_numbering', fresh=True)}/t")
    first = spark.createDataFrame([(f'{{"BMI": {i}}}',) for i in range(10)], "value string").repartition(2)
    assert publish(first, target) == 10
    second = spark.createDataFrame([('{"BMI": 1}',)] * 4, "value string").coalesce(1)
    assert publish(second, target) == 4
    written = target.read(spark)
    per_partition = {r.partition: sorted(x for x in r.offsets)
                     for r in written.groupBy("partition").agg(F.collect_list("offset").alias("offsets")).collect()}
    assert sorted(per_partition) == [0, 1, 2]
    for offsets in per_partition.values():
        assert offsets == list(range(len(offsets)))
    assert len(per_partition[2]) == 4


@pytest.fixture(scope="module")
def tables_in_parts(spark, small_tables_dir):
    """A tables folder whose topic dump is a folder of Parquet files, not one file."""
    folder = job_dir(spark, "tables_in_parts", fresh=True)
    topic = spark.read.parquet(table_path(small_tables_dir, "record_messages"))
    topic.repartition(3, "offset").write.parquet(table_path(folder, "record_messages"))
    return folder


@pytest.mark.parametrize("job", [streams.stream_decode_preview, streams.stream_distinct_records, streams.stream_prepare])
def test_topic_dump_in_parts_is_read_whole(spark, small_tables_dir, tables_in_parts, job):
    single, parts = job(spark, small_tables_dir), job(spark, tables_in_parts)
    assert parts.count() == single.count() > 0 and parts.exceptAll(single).count() == 0


def test_publishing_keeps_no_copy_of_the_messages(spark, monkeypatch):
    messages = spark.createDataFrame([(f'{{"BMI": {i}}}',) for i in range(10)], "value string").repartition(2)
    monkeypatch.setattr(type(messages), "persist", lambda *_: pytest.fail("messages are kept in memory"))
    assert publish(messages, TopicSource(path=f"{job_dir(spark, 'topic_unkept', fresh=True)}/t")) == 10
