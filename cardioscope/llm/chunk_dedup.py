"""Remove passages that stand in several documents, by content-defined chunks.

A gear hash rolls over the bytes of a text and sets a cut wherever it falls
below a bound.  Cuts depend on the bytes just before them alone, so a passage
has the same chunks wherever it stands, whatever was inserted ahead of it.
Equal digests show repeated chunks: the document with the smallest id keeps
them, and the others lose them where at least ``MIN_REPEAT_BYTES`` follow on each
other, so that common phrases are left alone.  What a document repeats within
itself alone stays.

Defined results: null and empty texts have no chunks; rows that share an id
are one document, and one of their texts is returned; a row without id is never changed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardioscope.llm.texts import map_texts
from cardioscope.session import materialize

#: Bytes between cuts, on average, before those that follow too closely are dropped.
CUT_EVERY = 24
#: A cut that follows the one before more closely is ignored.
MIN_CHUNK_BYTES = 12
#: Repeated chunks go if together, without a gap, they have this many bytes; about 18 words.
MIN_REPEAT_BYTES = 100

#: A random number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], dtype=np.uint32)


def cuts(text: bytes) -> np.ndarray:
    """Ends of the chunks of a text; the last one is its length.  No character is cut in two."""
    data = np.frombuffer(text, np.uint8)
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):  # each step doubles the bytes that the hash covers, to 16
        if len(data) > width:
            rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint32(width))
    found = np.flatnonzero((rolled[:-1] < np.uint32(2**32 // CUT_EVERY)) & (data[1:] & 0xC0 != 0x80)) + 1
    found = found[np.diff(found, prepend=0) >= MIN_CHUNK_BYTES]
    return np.append(found, len(data))


def chunks(text: bytes) -> tuple[list[int], list[int], list[int]]:
    """Digest, first byte and size of each chunk."""
    ends = cuts(text).tolist() if text else []
    starts = [0, *ends[:-1]] if ends else []
    return ([xxhash.xxh3_64_intdigest(text[a:b]) - (1 << 63) for a, b in zip(starts, ends)], starts,
            [b - a for a, b in zip(starts, ends)])


def repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """(id, start, size, first_ids) of each passage to remove, in bytes of the UTF-8 text.

    ``first_ids`` are the documents that keep its chunks.
    """
    cut = materialize(map_texts(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("body")), "body",
                                "digests array<long>, starts array<int>, sizes array<int>",
                                lambda texts: [list(column) for column in zip(*map(chunks, texts))] or [[], [], []]))
    rows = cut.select("id", F.inline(F.arrays_zip("digests", "starts", "sizes"))).toDF("id", "digest", "start", "size")
    firsts = materialize(rows.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                         .where("first_id < last_id").drop("last_id"))
    earlier = W.partitionBy("id").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    # Chunks without a gap between them have the same distance to the bytes repeated so far.
    gaps = F.col("start") - F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return (rows.join(firsts, "digest").where("id > first_id")
            .dropDuplicates(["id", "start"]).withColumn("gaps", gaps)
            .groupBy("id", "gaps").agg(F.min("start").alias("start"), F.sum("size").alias("size"),
                                       F.sort_array(F.collect_set("first_id")).alias("first_ids"))
            .where(F.col("size") >= min_bytes).drop("gaps"))


def without_spans(text: str, starts: list[int], sizes: list[int]) -> str:
    """``text`` without some spans of its UTF-8 bytes, given in order."""
    raw, kept, at = text.encode(), [], 0
    for start, size in zip(starts, sizes):
        kept.append(raw[at:start])
        at = start + size
    return b"".join([*kept, raw[at:]]).decode()


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """The documents that lose a passage: id, the text that is left, the spans removed and who keeps them.

    All other documents stay as they are and are not returned.
    """
    @F.pandas_udf("string")
    def cut_out(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([without_spans(*row) for row in zip(texts, starts, sizes)], dtype=object)

    spans = (repeated_passages(documents, doc_id, text, min_bytes).groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("removed"),
                  F.sum("size").alias("removed_bytes"),
                  F.array_sort(F.array_distinct(F.flatten(F.collect_list("first_ids")))).alias("kept_in")))
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).dropDuplicates(["id"])
    return texts.join(materialize(spans), "id").select(
        F.col("id").alias(doc_id), cut_out("body", "removed.start", "removed.size").alias(text),
        "removed", "removed_bytes", "kept_in")
