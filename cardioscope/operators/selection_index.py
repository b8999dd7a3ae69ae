"""Bitmap index of saved selections: which selections accept a row, for whole batches of rows.

For each facet and each listed value the index holds one bit per selection: set
if the selection lists the value, or lists nothing for the facet.  A row is
accepted by the selections whose bit is set for all of its facet values, so the
selections of a row are the intersection of ten bitmaps.  Selections are indexed
in blocks of limited size, which is all that tasks need beside the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardioscope.schema import FACETS

#: Selections in a block.
BLOCK = 4096
#: Rows whose bits are unpacked at a time.
STRIDE = 1024


class SelectionBlock:
    """Bitmaps of up to ``BLOCK`` selections, given as (filter_id, one list or null per facet)."""

    def __init__(self, selections: list[tuple]) -> None:
        self.ids = np.array([selection[0] for selection in selections], dtype=np.int64)
        self.bitmaps: dict[str, tuple[np.ndarray, dict[str, np.ndarray]]] = {}
        for place, facet in enumerate(FACETS, 1):
            lists = [{value for value in selection[place] or () if value is not None} for selection in selections]
            if any(lists):
                unset = np.array([not values for values in lists])
                listed = {value: unset.copy() for value in set().union(*lists)}
                for number, values in enumerate(lists):
                    for value in values:
                        listed[value][number] = True
                self.bitmaps[facet] = np.packbits(unset), {value: np.packbits(bits) for value, bits in listed.items()}

    def accepted(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Runs of rows of a batch: the first row, and a matrix of rows by selections."""
        bits = np.full((batch.num_rows, -(-len(self.ids) // 8)), 255, dtype=np.uint8)
        for facet, (others, listed) in self.bitmaps.items():
            values = batch.column(facet).dictionary_encode()
            table = np.stack([listed.get(value, others) for value in values.dictionary.to_pylist()] + [others])
            bits &= table[values.indices.fill_null(len(table) - 1).to_numpy(zero_copy_only=False)]
        for start in range(0, batch.num_rows, STRIDE):
            yield start, np.unpackbits(bits[start:start + STRIDE], axis=1, count=len(self.ids)).astype(bool)


def selection_blocks(filters: DataFrame, size: int | None = None) -> Iterator[SelectionBlock]:
    """The index of all selections, block by block in the order of their ids.

    The selections are sorted once and fetched in turn, each a single time.
    """
    rows = filters.select("filter_id", *FACETS).orderBy("filter_id").toLocalIterator()
    while block := [tuple(row) for row in islice(rows, size or BLOCK)]:
        yield SelectionBlock(block)
