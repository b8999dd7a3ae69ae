"""Shared helpers: run a function over the texts of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8; null becomes the empty text."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def shards(texts: list[bytes], size: int) -> Iterator[list[bytes]]:
    """Cut a list of texts into runs of about ``size`` bytes."""
    run, held = [], 0
    for text in texts:
        if run and held + len(text) > size:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def map_texts(frame: DataFrame, text: str, results: str,
              compute: Callable[[list[bytes]], list[list]], keep_text: bool = False) -> DataFrame:
    """Add columns computed from a text column.

    ``compute`` gets the texts of one batch as UTF-8 and returns one list of
    values for each column of the DDL string ``results``.  The other columns
    of ``frame`` pass through unchanged, except that one with the name of a
    result is replaced by it; the text itself is dropped unless ``keep_text``.
    """
    added = T.StructType.fromDDL(results)
    taken = {name.lower() for name in added.names} | (set() if keep_text else {text.lower()})
    kept = [field for field in frame.schema if field.name.lower() not in taken]
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(utf8(batch.column(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) for field in kept]
                + [pa.array(values, type=kind) for values, kind in zip(columns, arrow.types, strict=True)],
                names=[field.name for field in kept] + added.names)

    return frame.mapInArrow(run, T.StructType(kept + list(added)))
