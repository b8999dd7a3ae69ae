"""Deal documents to shards by jump consistent hashing, with DataFrame functions only.

The published algorithm (Lamping and Veach, 2014): a key walks a sequence of
ever larger shard numbers and stays at the last one below the shard count.  No
table of shards is needed, and one more shard takes 1/n of the rows, all into
itself.

Defined results: a null key is a key of its own; rows with equal keys share a
shard; a null text has no bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardioscope.session import materialize

#: Multiplier of the generator that the algorithm prescribes.
MULTIPLIER = 2862933555777941757
#: Jumps tried before the rare key that needs more gets as many as there are shards.
USUAL_JUMPS = 40
#: Stored with each row of a shard beside its text.
ROW_BYTES = 16


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of a 64-bit key, from 0 to ``shards`` - 1.

    The generator's 64-bit arithmetic wraps around, so it runs on decimals with a remainder.
    """
    wrap = F.lit(str(2**64)).cast("decimal(20,0)")

    def jump(state: Column, _: Column) -> Column:
        drawn = ((state.key * F.lit(MULTIPLIER).cast("decimal(19,0)") + 1) % wrap).cast("decimal(20,0)")
        top = F.floor(drawn / F.lit(2**33)).cast("double") + 1
        return F.when(state.next >= shards, state).otherwise(F.struct(
            drawn.alias("key"), state.next.alias("shard"),
            F.floor((state.next + 1) * (F.lit(2.0**31) / top)).cast("long").alias("next")))

    def walk(jumps: int) -> Column:
        start = F.struct(F.pmod(key.cast("decimal(20,0)"), wrap).cast("decimal(20,0)").alias("key"),
                         F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump)

    usual = walk(min(shards, USUAL_JUMPS))
    return F.when(usual.next >= shards, usual.shard).otherwise(walk(shards).shard).cast("int")


def assign_shards(documents: DataFrame, shards: int, doc_id: str = "doc_id") -> DataFrame:
    """``documents`` with ``shard``, and ``grown_shard`` for one shard more; no shuffle."""
    key = F.coalesce(F.col(doc_id).cast("long"), F.lit(-1))
    return documents.withColumns({"shard": jump_hash(key, shards), "grown_shard": jump_hash(key, shards + 1)})


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``slot``, their place in their shard by ``order``, from 0 without gaps.

    Rows are cut into ranges of ``order``; a row's slot is the number of its shard's
    rows in earlier ranges plus its place in its own, so no task holds a whole shard.
    """
    ranged = materialize(rows.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranged.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    place = F.row_number().over(W.partitionBy("shard", "part").orderBy(order)) - 1
    return (ranged.withColumn("place", place).join(starts, ["shard", "part"])
            .withColumn("slot", F.col("start") + F.col("place")).drop("part", "start", "place"))


def shard_manifest(documents: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document, without its text: size, checksum, shard, slot and the shard after growth."""
    body = F.coalesce(text, F.lit(""))
    rows = documents.select(F.col(doc_id).alias("id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
                            F.crc32(body).alias("text_crc32"))
    return (number_slots(assign_shards(rows, shards, "id"), "id")
            .select(F.col("id").alias(doc_id), "size", "text_crc32", "shard", "slot", "grown_shard"))
