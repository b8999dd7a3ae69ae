"""Removal of lines that stand in many documents, with an index that grows batch by batch.

The index holds sorted runs of line hashes, each with the number of documents that
have the line.  A new batch is merged against every run to set aside the lines that
one of them already knows as frequent; the rest become a run of their own.  Runs lie
in levels: once a level is full, its runs are merged into one run of the next level, so
there are never more than a few for each power of ``RUNS_PER_LEVEL``.  All runs are
bucketed and sorted by hash in the same way, so Spark merges a batch with them
without a shuffle of the runs.

A line is compared by its key: without white space at both ends, and with A-Z in
lower case.  Lines without a key (blank ones) are never removed.

Defined results: a null or empty text is one empty line; each row counts as a
document, also if rows repeat; rows that share an id keep their own texts.
DataFrame functions do all the work.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardioscope.session import job_dir, materialize

#: A line in at least this many documents is removed from all of them.
MIN_DOCUMENTS = 10
RUNS_PER_LEVEL = 2
#: Batches in which a whole table is added to an index.
BATCHES = 4
WHITE_SPACE = " \t\n\v\f\r"
#: Lines with at least one in this many of all occurrences are joined apart from the others.
HOT_SHARE = 10_000


def split_lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hash(line: Column) -> Column:
    """128-bit hash of a line's key; null if the key is empty."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    capitals = string.ascii_uppercase
    key = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, capitals, capitals.lower()))
    return F.when(bare != "", F.unhex(F.md5(key)))


class LineIndex:
    """Levelled sorted runs of (line, documents), kept as bucketed tables in the shared folder."""

    def __init__(self, spark: SparkSession, min_documents: int = MIN_DOCUMENTS, buckets: int | None = None) -> None:
        self.spark = spark
        self.min_documents = min_documents
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = job_dir(spark, "line_index", fresh=True)
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (line), each once for every document that has it."""
        counts = lines.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        for run in self.runs():
            counts = counts.join(run.where(F.col("documents") >= self.min_documents), "line", "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            self._forget(full)
            level += 1

    def frequent(self) -> DataFrame:
        """(line, documents) of the lines in at least ``min_documents``; counting of a line may stop there."""
        names = [name for level in self.levels for name in level]
        return self._merged(names).where(F.col("documents") >= self.min_documents)

    def close(self) -> None:
        """Take the runs' names out of the catalog; their files stay in the shared folder."""
        for level in self.levels:
            self._forget(level)
        self.levels = [[]]

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def _merged(self, names: list[str]) -> DataFrame:
        rows = self.spark.table(names[0])
        for name in names[1:]:
            rows = rows.union(self.spark.table(name))
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (counts.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)


def places_of(lines: DataFrame, frequent: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose ``line`` is ``frequent``.

    Very frequent lines, which could fill a task, are at most ``HOT_SHARE`` and
    are sent to all tasks; the others meet their rows by a shuffle.  A line's number
    of documents may come from one batch alone, so batches should resemble each other.
    """
    total = frequent.agg(F.sum("documents")).first()[0] or 0
    hot = F.col("documents") * HOT_SHARE >= total
    marked = lines.join(F.broadcast(frequent.where(hot).select("line", F.lit(True).alias("hot"))), "line", "left")
    return (marked.where("hot").drop("hot")
            .union(marked.where("hot is null").drop("hot").join(frequent.where(~hot).select("line"), "line", "left_semi")))


def without_places(lines: Column, dropped: Column) -> Column:
    """The array ``lines`` without the sorted places ``dropped``: the slices between them, one after the other."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda place: place + 1))
    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def remove_frequent_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_dropped`` and, in place of the text, what is left of it."""
    rows = documents.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"),
                            F.transform(split_lines(text), line_hash).alias("keys"))
    folder = f"{job_dir(documents.sparkSession, 'hashed_lines', fresh=True)}/rows"
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("id", "text_hash"), F.lit(BATCHES)))
    rows.write.partitionBy("batch").parquet(folder)
    hashed = documents.sparkSession.read.schema(rows.schema).parquet(folder)

    index = LineIndex(documents.sparkSession, min_documents)
    for batch in range(BATCHES):
        index.add(hashed.where(F.col("batch") == batch)
                  .select(F.explode(F.array_distinct("keys")).alias("line")).where("line is not null"))
    frequent = materialize(index.frequent())
    index.close()
    lines = hashed.select("id", "text_hash", F.posexplode("keys").alias("place", "line")).where("line is not null")
    dropped = (places_of(lines, frequent).groupBy("id", "text_hash")
               .agg(F.array_sort(F.collect_set("place")).alias("dropped"))
               .withColumnsRenamed({"id": "dropped_id", "text_hash": "dropped_hash"}))
    same = F.col(doc_id).eqNullSafe(F.col("dropped_id")) & (F.xxhash64(text) == F.col("dropped_hash"))
    lines_of = split_lines(text)
    results = {"n_lines": F.size(lines_of).cast("long"), "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
               text: F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit("")))
                      .otherwise(F.array_join(without_places(lines_of, F.col("dropped")), "\n"))}
    kept = [name for name in documents.columns if name.lower() not in {name.lower() for name in results}]
    return documents.join(dropped, same, "left").select(*kept, *(column.alias(name) for name, column in results.items()))
