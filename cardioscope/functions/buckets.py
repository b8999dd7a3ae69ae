"""Seeded, repeatable positions of keys for sampling and splitting.

A row's position depends only on its key and a seed, never on partitioning,
file order or other rows, so copies of a record always land together and a
rerun gives the same sample.  Positions come from a 64-bit hash, fine enough
for any fraction of any number of keys.  Sampling and splitting hash
differently, so that a sampled row says nothing about its split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_position(key: str, seed: int, purpose: str) -> Column:
    """Position in [0, 1) of a key under a seed, evenly spread."""
    hashed = F.xxhash64(F.col(key).cast("long"), F.lit(int(seed)), F.lit(purpose))
    return F.shiftrightunsigned(hashed, 11) / F.lit(2.0**53)


def sample_position(key: str, seed: int) -> Column:
    return key_position(key, seed, "sample")


def split_position(key: str, seed: int) -> Column:
    return key_position(key, seed, "split")
