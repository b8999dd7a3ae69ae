"""Mix sources to target weights by Pareto order sampling, with DataFrame functions only.

Every source gets a target number of words.  A document is expected to be
taken target / size times: the whole part of that number is certain, and the
rest is the document's chance of one more copy.  For that copy, documents are
ranked by the odds of a random number divided by the odds of their chance, and
the first ones are taken until the source's words are filled (Rosén, 1997).
The random number depends on id and seed alone, so reruns agree.

Documents of one source may differ in appeal: with an ``appeal`` column, the
expected copies are in proportion to it, up to the limit of repeats.

Defined results: a null source is a source of its own; null and empty texts
have no words and are taken as often as is certain; rows that share an id
share its luck; a source without weight gets nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardioscope.session import materialize

MAX_REPEATS = 3
#: Steps of rank in which a source's words are summed before the cut is sought in one of them.
STEPS = 1 << 12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A text that is never null and differs for each source, null included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def share_out(groups: DataFrame, total: str, within: list[str], max_repeats: int) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, none above ``max_repeats`` times its ``size``.

    What a full group leaves goes to the others by weight.  With the groups in
    the order in which they fill up, each one gives the level that would hold
    if it were the first with room; the highest of these levels is right.
    """
    every = W.partitionBy(*within, F.lit(0))
    order = every.orderBy(F.coalesce(F.try_divide("size", "weight"), F.lit(float("inf"))))
    limit = max_repeats * F.col("size")
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    return (groups.withColumn("level", F.try_divide(F.col(total) - full, open_weight))
            .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("level").over(every)))
            .drop("level"))


def pareto_rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Odds of the document's random number over the odds of its chance, drawn in from (0, inf) to (0, 1]."""
    number = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    rank = F.try_divide(number * (1 - chance), (1 - number) * chance)
    return F.coalesce(rank / (1 + rank), F.lit(1.0))


def plan_mix(rows: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often to take the documents of each source and appeal.

    ``rows`` has ``id``, ``source``, ``appeal`` and ``size`` of every document;
    ``weights`` has ``source`` and ``weight``; sources are as from ``source_key``.
    Returns ``source``, ``appeal``, ``source_size``, ``source_target``,
    ``whole`` (certain copies), ``chance`` of one more and ``cut``, the last rank that gets it.
    """
    classes = rows.groupBy("source", "appeal").agg(F.sum("size").alias("size"))
    sources = (classes.groupBy("source").agg(F.sum("size").alias("size")).join(weights, "source", "left")
               .withColumn("weight", F.coalesce("weight", F.lit(0)).cast("double"))
               .withColumn("total", F.sum("size").over(W.partitionBy(F.lit(0)))))
    targets = (share_out(sources, "total", [], max_repeats)
               .select("source", F.col("size").alias("source_size"), F.col("target").alias("source_target")))
    expected = F.coalesce(F.try_divide("target", "size"), F.lit(0.0))
    plan = materialize(
        share_out(classes.join(targets, "source").withColumn("weight", F.col("appeal") * F.col("size")),
                  "source_target", ["source"], max_repeats)
        .withColumns({"whole": F.floor(expected), "chance": expected - F.floor(expected)})
        .withColumn("need", F.sum(F.col("chance") * F.col("size")).over(W.partitionBy("source")))
        .drop("weight", "target", "size"))

    ranked = (rows.join(plan.where("chance > 0"), ["source", "appeal"])
              .withColumn("rank", pareto_rank(F.col("id"), F.col("chance"), seed))
              .withColumn("step", F.floor(F.col("rank") * STEPS)))
    earlier = W.partitionBy("source").orderBy("step").rowsBetween(W.unboundedPreceding, -1)
    last_step = materialize(
        ranked.groupBy("source", "step").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where("before < need and before + words >= need").select("source", "step", "before"))
    running = F.sum("size").over(W.partitionBy("source").orderBy("rank")) + F.col("before")
    cuts = (ranked.join(last_step, ["source", "step"]).withColumn("running", running)
            .groupBy("source").agg(F.coalesce(F.max(F.when(F.col("running") - F.col("size") / 2 <= F.col("need"), F.col("rank"))),
                                              F.first("step") / STEPS).alias("cut")))
    return materialize(plan.join(cuts, "source", "left").withColumn("cut", F.coalesce("cut", F.lit(1.0))).drop("need"))


def copies(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` (id, source, appeal and any more) with the columns of ``plan`` and ``copies`` to take."""
    rank = pareto_rank(F.col("id"), F.col("chance"), seed)
    lucky = (F.col("chance") > 0) & (rank <= F.col("cut"))
    return documents.join(plan, ["source", "appeal"]).withColumn("copies", F.col("whole") + lucky.cast("long"))


def mix_sources(documents: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", appeal: str | None = None, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix as one row per document, and as the documents themselves, repeated as often as they are taken.

    ``weights`` has ``source`` and ``weight``.  The first result has the id,
    ``size`` in words, ``source_size``, ``target`` of the source and ``copies``.
    """
    key = {"id": F.col(doc_id), "source": source_key(source),
           "appeal": F.coalesce(F.col(appeal).cast("double"), F.lit(0.0)) if appeal else F.lit(1.0)}
    keys = [column.alias(name) for name, column in key.items()]
    rows = materialize(documents.select(*keys, word_count(text).alias("size")))
    plan = plan_mix(rows, weights.select(source_key("source").alias("source"), "weight"), max_repeats, seed)
    report = copies(rows, plan, seed).select(F.col("id").alias(doc_id), "size", "source_size",
                                             F.col("source_target").alias("target"), "copies")
    taken = (copies(documents.select(*keys, F.struct("*").alias("row")), plan, seed)
             .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))))
    return report, taken.select("row.*")
