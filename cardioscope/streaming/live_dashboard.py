"""The dashboard's figures over history plus live arrivals, without reading the history again.

History and every micro-batch are reduced to three small tables from which all
figures of any selection follow: counts and sums per facet combination, counts
of BMI values per facet combination, and the latest rows of each combination.
The reduced tables of many batches are merged from time to time, so a refresh
reads one merged part and a few recent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardioscope.functions.columns import usable
from cardioscope.operators import ordering, summaries
from cardioscope.operators.cohorts import facet_filter
from cardioscope.schema import AGE, BMI, FACETS, LABEL
from cardioscope.session import VersionList, path_exists
from cardioscope.sources.topic import TopicSource
from cardioscope.streaming import jobs

LATEST = 50
#: Batches that are merged into one part.
MERGE_AFTER = 20
MERGED_COLUMNS = {"totals": summaries.ADDITIVE_MEASURES, "values": ["c"]}


def reduce_rows(rows: DataFrame) -> dict[str, DataFrame]:
    """The three reduced tables of some live or history rows."""
    measured = rows.where(F.col(AGE).isNotNull() & F.col(LABEL).isNotNull() & usable(BMI).isNotNull())
    return {
        "totals": rows.groupBy(*FACETS, LABEL).agg(*summaries.additive_measures()),
        "values": measured.groupBy(*FACETS, LABEL, F.col(BMI).alias("v")).agg(F.count(F.lit(1)).alias("c")),
        "latest": latest_by_combination(rows.select(*dict.fromkeys([*ordering.LATEST_COLUMNS, *FACETS]))),
    }


def latest_by_combination(rows: DataFrame) -> DataFrame:
    """The latest rows of each facet combination; those of any selection are among them."""
    own = Window.partitionBy(*FACETS).orderBy(F.col("arrived_at").desc(), F.col("record_id").desc())
    return rows.withColumn("_place", F.row_number().over(own)).where(F.col("_place") <= LATEST).drop("_place")


def merge_reduced(name: str, rows: DataFrame) -> DataFrame:
    """One reduced table from the rows of several."""
    if name == "latest":
        return latest_by_combination(rows)
    sums = MERGED_COLUMNS[name]
    return rows.groupBy(*(c for c in rows.columns if c not in sums)).agg(*(F.sum(c).alias(c) for c in sums))


class LiveDashboard:
    """History plus live arrivals, refreshed on a timer, filtered on demand.

    ``start`` reduces the history once, then appends the reduced arrivals every
    ``refresh`` interval; ``figures`` answers a selection from the reduced tables.
    Everything lies in ``folder``: a dashboard started on the folder of an earlier
    one goes on where that one stopped.
    """

    def __init__(self, records: DataFrame, source: TopicSource, folder: str, refresh: str = jobs.REFRESH_EVERY,
                 merge_after: int = MERGE_AFTER) -> None:
        self.spark, self.records, self.source = records.sparkSession, records, source
        self.folder, self.refresh, self.merge_after = folder, refresh, merge_after
        self.merged = VersionList(self.spark, f"{folder}/merged_parts")
        self.query: StreamingQuery | None = None

    def start(self) -> LiveDashboard:
        if self.merged.current() is None:
            self._write_merged(reduce_rows(jobs.history_rows(self.records)), 0)
        rows = jobs.live_rows(jobs.decoded_stream(self.spark, self.source, object_flag=True))
        self.query = jobs.with_trigger(rows.writeStream.foreachBatch(self.add)
                                       .option("checkpointLocation", f"{self.folder}/checkpoint"), self.refresh).start()
        return self

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's reduced rows under its number; a repeated batch replaces its own.

        All earlier batches are complete by then, so they may be merged.
        """
        if batch_id - int(self.merged.current()) >= self.merge_after:
            self._write_merged({name: merge_reduced(name, self.reduced(name, batch_id)) for name in ("totals", "values", "latest")}, batch_id)
        batch = batch.persist()
        try:
            for name, rows in reduce_rows(batch).items():
                rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    def _write_merged(self, tables: dict[str, DataFrame], before: int) -> None:
        """Write what all batches ``before`` a number come to, history included."""
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self.folder}/merged/{before}/{name}")
        self.merged.publish(str(before))

    def reduced(self, name: str, before: int | None = None) -> DataFrame:
        """Rows of a reduced table from history and all batches, or those ``before`` a number, each batch by itself."""
        start = self.merged.current()
        rows = self.spark.read.parquet(f"{self.folder}/merged/{start}/{name}")
        if path_exists(self.spark, f"{self.folder}/{name}"):
            recent = self.spark.read.parquet(f"{self.folder}/{name}").where(F.col("batch") >= int(start))
            rows = rows.unionByName((recent if before is None else recent.where(F.col("batch") < before)).drop("batch"))
        return rows

    def catch_up(self) -> None:
        """Block until everything the topic holds now has been counted."""
        if self.query is not None:
            self.query.processAllAvailable()

    def figures(self, selection: dict[str, list[str]] | None) -> dict[str, DataFrame]:
        """The dashboard's four figures for a selection, as ``dashboard.figures`` gives them for rows."""
        totals, values, latest = (facet_filter(self.reduced(name), selection) for name in ("totals", "values", "latest"))
        measures = totals.groupBy(LABEL).agg(*(F.sum(c).alias(c) for c in summaries.ADDITIVE_MEASURES))
        counts = values.groupBy(AGE, LABEL, "v").agg(F.sum("c").alias("c"))
        return {
            "class_share": summaries.share_of_measures(measures),
            "box_by_age_class": summaries.box_from_counts(counts, [AGE, LABEL]),
            "risk_profile": summaries.profile_of_measures(measures),
            "latest_rows": ordering.latest_rows(latest, LATEST),
        }

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
