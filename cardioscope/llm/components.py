"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node it reaches.

    Each round gives a node the smallest root among its neighbours, then the
    root of that root, until the sum of all roots no longer falls.  Chains
    shrink by doubling, so the rounds grow with the logarithm of the longest.
    Both tables of each join are read from the shared folder, so Spark can
    split a node with very many links.  Links with a null end are ignored.
    """
    ends = links.where("a is not null and b is not null").select("a", "b")
    pairs = materialize(ends.union(ends.select("b", "a")).union(ends.select("a", "a"))
                        .union(ends.select("b", "b")).distinct())
    roots = materialize(pairs.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node"))
    total = None
    while True:
        near = materialize(pairs.join(roots, pairs.b == roots.node)
                           .groupBy("a").agg(F.min("root").alias("near")))
        roots = materialize(near.join(roots, near.near == roots.node).select(near.a.alias("node"), "root"))
        before, total = total, roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return roots
