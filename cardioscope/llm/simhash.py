"""Near-duplicate documents by SimHash: fingerprints, exact comparison, classes.

A fingerprint has a bit set where over half of the text's word shingles have
it set in their 64-bit hash.  Documents are linked when their fingerprints
differ in at most ``RADIUS`` bits, and form classes over all such links.

Equal fingerprints are compared once.  Two fingerprints within r bits agree in
one of r + 1 bands of their bits, so only fingerprints that share a band value
meet; a value that many share is split into blocks, and each pair of blocks is
a group of its own.  Inside a group, tiles sorted by population count are
compared by exclusive-or and bit counts; tile pairs whose counts differ by
more than the radius are skipped.  Each group returns a spanning set of its
links, not every pair.

Defined results: null, empty and blank texts have fingerprint zero and are
linked like any other; a text with fewer words than a shingle is one shingle.
Classes are formed over fingerprints, so rows without id, or with an id that
other texts have too, link as any other and join no unrelated texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.llm.components import connected_components
from cardioscope.llm.texts import map_texts
from cardioscope.session import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Fingerprints in a block; two blocks meet in one group.
BLOCK = 2048
#: Fingerprints along each side of a comparison tile.
TILE = 512


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) > size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * np.add.reduce(bits, axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document."""
    return map_texts(documents.select(F.col(doc_id).alias("id"), F.col(text).alias("body")), "body",
                     "fingerprint long", lambda texts: [[fingerprint(t, shingle_words) for t in texts]])


def block_links(values: np.ndarray, ids: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links between ``values`` that differ in at most ``radius`` bits, as ids."""
    counts = np.bitwise_count(values).astype(np.int16)
    order = np.argsort(counts, kind="stable")
    values, ids, counts = values[order], ids[order], counts[order]
    root = np.arange(len(values))

    def join(a: np.ndarray, b: np.ndarray) -> None:
        """Merge the classes at both ends of each link."""
        while len(a):
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            apart = high != low
            a, b = a[apart], b[apart]
            np.minimum.at(root, high[apart], low[apart])
            while (root[root] != root).any():
                root[:] = root[root]

    for i in range(0, len(values), TILE):
        for j in range(i, len(values), TILE):
            if counts[j] - counts[min(i + TILE, len(values)) - 1] > radius:
                break
            near = np.bitwise_count(values[i:i + TILE, None] ^ values[None, j:j + TILE]) <= radius
            a, b = np.nonzero(np.triu(near, 1) if i == j else near)
            join(a + i, b + j)
    linked = root != np.arange(len(values))
    return ids[linked], ids[root[linked]]


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one row per ``fingerprint`` with an ``id`` that stands for it in the links.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    bands = F.array(*(
        F.struct(F.lit(band).alias("band"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1).alias("value"))
        for band, (low, high) in enumerate(zip(edges, edges[1:]))))
    banded = distinct.where("id is not null").select("fingerprint", "id", F.inline(bands))
    shared = materialize(banded.groupBy("band", "value").count().where("count > 1"))
    own, other, blocks = F.col("own"), F.col("other"), F.col("blocks")
    groups = (banded.join(shared, ["band", "value"])
              .withColumn("blocks", F.ceil(F.col("count") / block))
              .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .where((own != other) | (blocks == 1))
              .groupBy("band", "value", F.least(own, other), F.greatest(own, other))
              .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                value, key = (members.values.field(i).to_numpy() for i in range(2))
                ends = block_links(value.view(np.uint64), key, radius)
                yield pa.RecordBatch.from_arrays([pa.array(end) for end in ends], names=["a", "b"])

    return groups.select("members").mapInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest id that links reach, the document's own included.
    """
    marked = materialize(fingerprints(documents, doc_id, text, shingle_words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), radius))
    rooted = materialize(distinct.join(roots, distinct.fingerprint == roots.node, "left")
                         .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")))
    smallest = materialize(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")))
    classes = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return (marked.join(classes, "fingerprint")
            .select(F.col("id").alias(doc_id),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each_class(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with the smallest id of their near-duplicate class, columns unchanged.

    Rows that share an id stay or go together, but of repeated rows one stays; a
    row without id stays.
    """
    marked = materialize(near_duplicate_classes(documents, doc_id, text, **options))
    copies = marked.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    repeated = materialize(marked.where(F.col(doc_id).isNotNull()).groupBy(doc_id).count().where("count > 1").select(doc_id))
    kept = documents.join(copies, doc_id, "left_anti").select(documents.columns)
    again = kept.join(repeated, doc_id, "left_semi").withColumn("_text_hash", F.xxhash64(text))
    return (kept.join(repeated, doc_id, "left_anti").select(documents.columns)
            .unionByName(again.dropDuplicates([doc_id, "_text_hash"]).select(documents.columns)))
