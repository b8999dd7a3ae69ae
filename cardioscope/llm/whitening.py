"""Whitening of embeddings from exact integer cross-products of bit planes.

Entries are rounded down to whole steps and shifted so that the smallest is
zero.  The bits of one value and place over all rows of a batch form a plane,
packed into 64-bit words.  The cross-product of two dimensions is the sum over
their planes of the bits that two planes share, weighted by the powers of two
that the planes stand for.  A last dimension that is always one gives the sums
and the number of rows in the same way.  Everything stays an integer until the
scatter matrix is centred, so a large common offset costs no precision; only
then are the eigenvectors computed.

Defined results: null vectors and those with null or non-finite entries are
left out, and so are vectors that have another length than most (the longer
one on a tie) and entries beyond ``LARGEST``.  Repeated rows count each time.
Components without variance are left out, so a table with fewer than two
different vectors has no components and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole steps in one unit of an entry.
STEPS = 64
#: Entries up to this size fit into 64 bits as steps.
LARGEST = 2.0**55
COMPONENTS = 32
#: Variance below this share of the largest one is rounding.
LEAST_VARIANCE = 1e-12
#: Powers of two that are summed in one number; larger ones go to the next.
LIMB_BITS = 16


@dataclass
class Whitening:
    """What turns a vector into whitened components; its size depends on the dimensions only."""

    size: int        # length of the vectors
    low: int         # the step that counts as zero
    n: int           # vectors fitted
    sums: list[int]  # of the shifted steps, by dimension
    axes: np.ndarray      # one row for each component: unit eigenvector over its deviation
    explained: list[float]  # share of the whole variance, by component


def usable_vectors(vectors: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """The rows whose vector has only finite entries, and ``size`` of them if given."""
    good: Column = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.where(good if size is None else good & (F.size(vector) == size))


def steps(column: pa.Array, fitted: int, low: int) -> np.ndarray:
    """Shifted whole steps of the vectors of a batch, one row each."""
    entries = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    return np.floor(entries * STEPS).astype(np.int64).reshape(-1, fitted) - low


def add_shared_bits(scatter: np.ndarray, rows: np.ndarray) -> None:
    """Add the cross-products of shifted steps to ``scatter`` [limb, dimension, dimension up to it].

    A cross-product is the sum of its limbs, each times 2 to the ``LIMB_BITS`` * limb.
    """
    rows = np.pad(np.column_stack([rows, np.ones(len(rows), dtype=np.int64)]), ((0, -len(rows) % 64), (0, 0)))
    bits = range(int(rows.max()).bit_length())
    columns = np.ascontiguousarray(rows.T)
    planes = np.stack([np.packbits(columns >> bit & 1 != 0, axis=1).view(np.uint64) for bit in bits], axis=1)
    dimension, power = np.nonzero(planes.any(axis=2))
    words = planes[dimension, power]
    for own, i, bit in zip(words, dimension, power, strict=True):
        upto = np.searchsorted(dimension, i, side="right")
        limb, rest = np.divmod(power[:upto] + bit, LIMB_BITS)
        shared = np.bitwise_count(words[:upto] & own).sum(axis=1, dtype=np.int64)
        np.add.at(scatter, (limb, i, dimension[:upto]), shared << rest)


def integer_scatter(vectors: DataFrame, vector: str, size: int, low: int, high: int) -> list[list[int]]:
    """Exact cross-products of steps shifted to 0 to ``high``, with a dimension of ones last.

    A task returns one number for each pair of dimensions and limb, whatever its number of vectors.
    """
    shape = (2 * high.bit_length() // LIMB_BITS + 1, size + 1, size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                add_shared_bits(scatter, steps(batch.column(0), size, low))
        cells = np.flatnonzero(scatter)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(scatter.ravel()[cells])], names=["cell", "total"])

    cells = (vectors.select(vector).mapInArrow(run, "cell long, total long")
             .groupBy("cell").agg(F.sum("total")).collect())
    scatter = [[0] * (size + 1) for _ in range(size + 1)]
    for cell, total in cells:
        limb, i, j = map(int, np.unravel_index(cell, shape))
        scatter[i][j] += total << LIMB_BITS * limb
    for i in range(size + 1):
        for j in range(i):
            scatter[j][i] = scatter[i][j]
    return scatter


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable vectors; none if there are none.  Reads ``vectors`` twice."""
    length = F.size(vector)
    common = (usable_vectors(vectors, vector).where(length > 0).groupBy(length.alias("size"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.array_min(vector)).cast("double").alias("low"),
                   F.max(F.array_max(vector)).cast("double").alias("high"))
              .orderBy(F.desc("n"), F.desc("size")).first())
    if common is None:
        return None
    size, low = common["size"], int(np.floor(common["low"] * STEPS))
    high = int(np.floor(common["high"] * STEPS)) - low
    scatter = integer_scatter(usable_vectors(vectors, vector, size), vector, size, low, high)
    n, sums = scatter[size][size], scatter[size][:size]
    # Both terms are whole numbers of any length; the division rounds once.
    covariance = np.array([[(n * scatter[i][j] - sums[i] * sums[j]) / n**2 for j in range(size)] for i in range(size)])
    variance, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variance)[:components] if variance[k] > LEAST_VARIANCE * max(variance[-1], 1e-300)]
    return Whitening(size, low, n, sums,
                     (axes[:, order] / np.sqrt(variance[order])).T, (variance[order] / np.trace(covariance)).tolist())


def project(rows: np.ndarray, fitted: Whitening) -> np.ndarray:
    """Whitened components of shifted steps, one row for each vector."""
    means = np.array([total / fitted.n for total in fitted.sums])
    return (rows - means) @ fitted.axes.T


def deviations(rows: np.ndarray, fitted: Whitening) -> list[int]:
    """Squared distance from the mean times the squared number of vectors, exact."""
    furthest = fitted.n * int(np.abs(rows).max(initial=0)) + max(fitted.sums)
    fits = fitted.size * furthest**2 < 2**63
    kind = np.int64 if fits else object
    apart = fitted.n * rows.astype(kind) - np.array(fitted.sums, dtype=kind)
    return (apart**2).sum(axis=1).tolist()


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = len(fitted.axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            whitened = project(steps(batch.column(0), fitted.size, fitted.low), fitted)
            rows = np.column_stack([whitened, np.ones(len(whitened))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = (usable_vectors(vectors, vector, fitted.size).select(vector).mapInArrow(run, "cell long, total double")
             .groupBy("cell").agg(F.sum("total")).collect())
    total = np.zeros((k + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(k + 1, k + 1) / fitted.n
    means = total[k, :k]
    return float(np.abs(total[:k, :k] - np.outer(means, means) - np.eye(k)).max())


def whiten(vectors: DataFrame, fitted: Whitening, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) of each usable vector; ``whitened`` holds the components by falling variance."""
    rows = usable_vectors(vectors, vector, fitted.size).select(F.col(vector_id).alias("id"), F.col(vector).alias("entries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = steps(batch.column(1), fitted.size, fitted.low)
            whitened = project(own, fitted)
            ends = np.arange(len(own) + 1, dtype=np.int32) * len(fitted.axes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations(own, fitted), type=pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))], names=["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("id", vector_id)
