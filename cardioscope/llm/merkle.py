"""Hash tree over a dataset: one digest for all rows, and a proof for each row.

Rows form one tree for each group (such as a source), and the roots of these
trees form the tree above them.  ``FANOUT`` neighbours make a parent: the
SHA-256 of their digests, as lowercase hex, one after the other.  The hash of a
parent is kept as it stood before each child went in.  So a changed child needs
only the state of its own slot, its new digest and the siblings to its right.

A tree is cut into blocks of ``FANOUT`` ** ``LEVELS`` neighbours; a task builds
the levels inside one block, and the digests of the blocks are the leaves of
the next layer.  On the way back each block gets the siblings on its path to the
root and passes them on, so no task holds more than a block, whatever the size
of a group, and the driver holds no digests but the root.

Defined results: rows that share an order key are ordered by their digests;
repeated rows are leaves of their own; null groups and null keys come first;
null values are hashed as ``-``, which no other value gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardioscope.session import materialize

FANOUT = 16
#: Levels of a tree that one task builds.
LEVELS = 3
BLOCK = FANOUT**LEVELS

#: Digests to the left and right of a node in its run, joined.
SIBLINGS = "array<struct<left: string, right: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values' texts, each with its length in bytes before it, so that none runs into the next."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` in their ``tree`` by ``order``, and the tree's number of rows as ``leaves``.

    Rows are cut into ranges of the order; a place is the number of the tree's rows in
    earlier ranges plus the place in the own one, so no task holds a whole tree.
    """
    ranged = materialize(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    tree = W.partitionBy("tree")
    starts = (ranged.groupBy("tree", "part").count()
              .withColumn("leaves", F.sum("count").over(tree))
              .withColumn("start", F.sum("count").over(tree.orderBy("part")) - F.col("count")).drop("count"))
    own = F.row_number().over(W.partitionBy("tree", "part").orderBy(*order)) - 1
    return ranged.withColumn("own", own).join(starts, ["tree", "part"]).withColumn(
        "place", F.col("start") + F.col("own")).drop("part", "own", "start")


class Level:
    """Neighbouring digests, and the kept hash states of their parents."""

    def __init__(self, digests: list[str]) -> None:
        self.digests = digests
        self.states: list = []   # of the parent, before each digest went in
        self.parents: list[str] = []
        for start in range(0, len(digests), FANOUT):
            parent = hashlib.sha256()
            for digest in digests[start:start + FANOUT]:
                self.states.append(parent.copy())
                parent.update(digest.encode())
            self.parents.append(parent.hexdigest())

    def siblings(self, place: int) -> dict[str, str]:
        start = place - place % FANOUT
        return {"left": "".join(self.digests[start:place]), "right": "".join(self.digests[place + 1:start + FANOUT])}


def levels_of(digests: list[str], whole: bool) -> list[Level]:
    """The levels inside a block; a ``whole`` tree ends at its root, part of a larger one after ``LEVELS``."""
    levels: list[Level] = []
    while len(digests) > 1 if whole else len(levels) < LEVELS:
        levels.append(Level(digests))
        digests = levels[-1].parents
    return levels


def _block(table: pa.Table) -> tuple[pa.Table, list[Level]]:
    table = table.sort_by("place")
    return table, levels_of(table["digest"].to_pylist(), table["leaves"][0].as_py() <= BLOCK)


def block_roots(nodes: DataFrame) -> DataFrame:
    """(tree, place, leaves, digest) of the layer above ``nodes``: one row for each block."""
    def run(table: pa.Table) -> pa.Table:
        table, levels = _block(table)
        digest = levels[-1].parents[0] if levels else table["digest"][0].as_py()
        return pa.table({"tree": table["tree"][:1], "place": pa.array([table["place"][0].as_py() // BLOCK]),
                         "leaves": pa.array([-(-table["leaves"][0].as_py() // BLOCK)]), "digest": pa.array([digest])})

    return (nodes.select("tree", "place", "leaves", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
            .applyInArrow(run, "tree string, place long, leaves long, digest string"))


def layers_of(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and the layers of blocks above them; the last has one node, the root, for each tree."""
    layers = [leaves]
    while layers[-1].where("leaves > 1").limit(1).count() or len(layers) == 1:
        layers.append(materialize(block_roots(layers[-1])))
    return layers


def _blocks_with_paths(nodes: DataFrame, paths: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).cogroup(
        paths.groupBy("tree", F.col("place").alias("block")))


def paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(tree, place, subroot, path) of ``nodes``, from the paths of the blocks that they form."""
    def run(own: pa.Table, above: pa.Table) -> pa.Table:
        own, levels = _block(own)
        upper = above["path"][0].as_py()
        found = []
        for place in range(len(own)):
            found.append([level.siblings(place // FANOUT**k) for k, level in enumerate(levels)] + upper)
        return pa.table({"tree": own["tree"], "place": own["place"],
                         "subroot": pa.array([above["subroot"][0].as_py()] * len(own), pa.string()),
                         "path": pa.array(found, above.schema.field("path").type)})

    return _blocks_with_paths(nodes.select("tree", "place", "leaves", "digest"), paths).applyInArrow(
        run, f"tree string, place long, subroot string, path {SIBLINGS}")


def fold_rows(leaves: DataFrame, paths: DataFrame, root: str) -> DataFrame:
    """Proof of each leaf, and the root that follows when its ``current`` digest takes its place."""
    def fold(rows: int, current: list[str], levels: list[Level], upper: list[dict]) -> Iterator[tuple[str, str]]:
        above = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in upper]
        rest = "".join(step["left"] + step["right"] for step in upper).encode()
        for place in range(rows):
            proof, digest = hashlib.sha256(), current[place]
            for k, level in enumerate(levels):
                node = place // FANOUT**k
                siblings = level.siblings(node)
                proof.update((siblings["left"] + siblings["right"]).encode())
                parent = level.states[node].copy()
                parent.update((digest + siblings["right"]).encode())
                digest = parent.hexdigest()
            proof.update(rest)
            for state, right in above:
                parent = state.copy()
                parent.update(digest.encode() + right)
                digest = parent.hexdigest()
            yield proof.hexdigest(), digest

    def run(own: pa.Table, above: pa.Table) -> pa.Table:
        own, levels = _block(own)
        folded = list(fold(len(own), own["current"].to_pylist(), levels, above["path"][0].as_py()))
        return pa.table({"id": own["id"], "leaf": own["digest"],
                         "subroot": pa.array([above["subroot"][0].as_py()] * len(own), pa.string()),
                         "proof_sha256": pa.array([proof for proof, _ in folded], pa.string()),
                         "folded_root": pa.array([digest for _, digest in folded], pa.string())})

    kind = leaves.schema["id"].dataType.simpleString()
    folded = _blocks_with_paths(leaves, paths).applyInArrow(
        run, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return (folded.withColumn("root", F.lit(root)).withColumn("verified", F.col("folded_root") == F.col("root"))
            .select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"))


def manifest(rows: DataFrame) -> DataFrame:
    """Manifest of ``rows`` (id, group, digest, current), ordered by id in each group.

    ``digest`` is that of the row as it was recorded and ``current`` as it is now;
    a row whose ``current`` digest does not lead to the recorded root is not ``verified``.
    """
    named = rows.select("id", "digest", "current", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"))
    leaves = materialize(number_leaves(named, ["id", "digest"]))
    layers = layers_of(leaves)
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    tops = materialize(number_leaves(subroots, ["name"]))
    upper = layers_of(tops)
    top = upper[-1].first()
    paths = upper[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(SIBLINGS).alias("path"))
    for nodes in reversed(upper[:-1]):
        paths = materialize(paths_below(nodes, paths))
    paths = (tops.join(paths.select("place", "path"), "place")
             .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "path"))
    for nodes in reversed(layers[1:-1]):
        paths = materialize(paths_below(nodes, paths))
    return fold_rows(leaves, paths, top.digest if top else "")
