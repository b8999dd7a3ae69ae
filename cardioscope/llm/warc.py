"""Write pages as WARC archives, and index the captures of archives in one global order.

Writing: a page whose payload was seen before is a ``revisit`` record that
names the first capture, all others are ``response`` records.  Archives are
written by Spark's text writer with the record end as line end, so they can go
to any store that Spark reaches.

Reading: each archive gives a run of captures, sorted by URL key and time.  The
runs are dealt out by ranges of the key; in each range a loser tree merges them,
so the partitions, one after the other, hold the whole capture history in order.

Defined results: a null page is an empty payload; a null URL has the empty key;
without a capture time, captures carry the first second of 1970; rows that share
the id of a response are responses.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.session import job_dir, materialize

RECORD_END = "\r\n\r\n"
#: Payloads below this size are stored again each time; a revisit record would not be smaller.
MIN_REVISIT_BYTES = 100
#: Bounds an archive's size; Spark reads an archive as one value of 2 GB at most.
RECORDS_PER_ARCHIVE = 10_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

CAPTURE = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, archive_offset long")


def header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line ends inside the value are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured_at: Column | None = None, records_per_archive: int = RECORDS_PER_ARCHIVE) -> str:
    """Write one record per page to gzipped WARC files in a new ``folder``; returns the folder."""
    payload = F.coalesce(F.col(html), F.lit(""))
    epoch = F.lit(0).cast("timestamp")
    time = epoch if captured_at is None else F.coalesce(captured_at, epoch)
    captures = pages.select(F.col(page_id).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                            time.alias("time"))
    captures = captures.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    repeated = materialize(captures.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
                           .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    header("Content-Length", F.col("size")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp("time", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, F.concat(F.lit(f"<{ID_PREFIX}"), F.col("first"), F.lit(">")))),
        header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    (captures.join(repeated, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_archive).text(folder))
    return folder


def url_key(url: str) -> str:
    """Sort key of a URL: host parts from the right, then path and query, in lower case without scheme and ``www``."""
    host, rest = re.match(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\d*\.)?([^/:?#]*)(?::\d*)?([^#]*)",
                          url.lower()).groups() if "//" in url else ("", url.lower())
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}" if url else ""


def read_headers(stream: io.BufferedIOBase) -> dict[bytes, bytes]:
    """The header lines up to an empty one; names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.partition(b":")
        found[name.lower()] = value.strip()
    return found


def page_number(record: bytes | None) -> int | None:
    number = (record or b"").strip(b"<>").removeprefix(ID_PREFIX.encode())
    return int(number) if number else None


def read_archive(name: str, content: bytes) -> Iterator[tuple]:
    """The captures of a gzipped archive, one record in memory at a time.  A damaged record is an error."""
    with gzip.open(io.BytesIO(content)) as stream:
        while True:
            offset = stream.tell()
            if not stream.readline():
                return
            record = read_headers(stream)
            block = io.BytesIO(stream.read(int(record[b"content-length"])))
            stream.read(len(RECORD_END))
            block.readline()
            size, payload = int(read_headers(block)[b"content-length"]), block.read()
            kind = record[b"warc-type"].decode()
            digest = record[b"warc-payload-digest"].decode().removeprefix("sha256:")
            if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                raise ValueError(f"damaged record in {name} at {offset}")
            yield (url_key(record.get(b"warc-target-uri", b"").decode()), record[b"warc-date"].decode(),
                   page_number(record[b"warc-record-id"]), kind, page_number(record.get(b"warc-refers-to")),
                   size, digest, name, offset)


def merge_runs(runs: list[list[tuple]], key=lambda capture: capture) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, the winner moves up."""
    count = len(runs)
    streams = [iter(run) for run in runs]

    def head(run: int) -> tuple:
        item = next(streams[run], None)
        return (1,) if item is None else (0, key(item), run, item)

    heads = [head(run) for run in range(count)]
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
    best = winners[1] if count else 0
    while count and heads[best][0] == 0:
        yield heads[best][3]
        heads[best] = head(best)
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def capture_order(capture: tuple) -> tuple:
    """URL key, time, page id; a missing id comes first."""
    return capture[0], capture[1], -1 if capture[2] is None else capture[2], capture[8]


def record_batch(captures: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*captures) if captures else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, schema.types, strict=True)], schema=schema)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """All captures of the archives in ``folder``, ordered by URL key and time over all partitions."""
    schema = pa.schema([(field.split()[0], pa.int64() if field.endswith("long") else pa.string())
                        for field in CAPTURE.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*(column for column in batch.columns), strict=True):
                name = name.as_py().rpartition("/")[2]
                yield record_batch(sorted(read_archive(name, content.as_py()), key=capture_order), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: list[list[tuple]] = []
        for batch in batches:
            for capture in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if runs and capture_order(runs[-1][-1]) <= capture_order(capture):
                    runs[-1].append(capture)
                else:
                    runs.append([capture])
        yield record_batch(list(merge_runs(runs, capture_order)), schema)

    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = materialize(archives.mapInArrow(read, CAPTURE))
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(merge, CAPTURE)


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write the pages as archives to the shared folder and return the index of what can be read back."""
    spark = pages.sparkSession
    return capture_index(spark, write_archives(pages, f"{job_dir(spark, 'archives', fresh=True)}/warc", **options))
