"""Dashboard cohorts: saved facet selections applied to survey records.

A selection lists accepted values per facet.  A record matches when, for
every facet whose list is non-empty, its value is one of the listed values
(exact text; a null value never matches).  Null or empty lists impose nothing.

Figures of every saved selection at once come from one pass over reduced
records.  Records are first aggregated to facet combinations; a bitmap index (see
``selection_index``) then tells which selections accept a combination.  Sums per
selection are added up inside the tasks, so no pairs of selection and record are
written out; latest rows keep at most n per selection and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardioscope.functions.columns import usable
from cardioscope.operators.ordering import LATEST_COLUMNS
from cardioscope.operators.selection_index import SelectionBlock, selection_blocks
from cardioscope.operators.summaries import (
    ADDITIVE_MEASURES, QUARTILES, WHISKER_REACH, additive_measures, profile_of_measures, share_of_measures,
)
from cardioscope.schema import FACETS, LABEL
from cardioscope.session import materialize

#: Selections whose box plots are computed together.
CHUNK = 128
#: Ranges that the values of all box plots are split into, and the fewest rows of a range.
RANGES = 4096
RANGE_ROWS = 256
#: Ranges whose counts a task holds before it passes them on.
HELD_RANGES = 1024


def selection_of(filters: DataFrame, filter_id: int | None = None) -> dict[str, list[str]]:
    """The lists of one saved selection (the smallest id by default).

    Returns facet -> distinct non-null listed values, for constrained facets only.
    """
    if filter_id is None:
        rows = filters.orderBy("filter_id").limit(1).collect()
    else:
        rows = filters.where(F.col("filter_id") == F.lit(filter_id)).limit(2).collect()
    if not rows:
        raise ValueError(f"no saved selection with filter_id={filter_id}")
    if len(rows) > 1:
        raise ValueError(f"filter_id={filter_id} is not unique")
    row = rows[0].asDict()
    out = {}
    for facet in FACETS:
        values = [v for v in dict.fromkeys(row.get(facet) or []) if v is not None]
        if values:
            out[facet] = values
    return out


def facet_filter(df: DataFrame, selection: dict[str, list[str]] | None) -> DataFrame:
    """Rows matching a selection: any listed value within a facet, all facets together.

    Facets absent from the table are skipped.  The conjunction of ``isin``
    tests reaches the Parquet scan as pushed filters.
    """
    if not selection:
        return df
    conds = [
        F.col(facet).isin(values)
        for facet, values in selection.items()
        if values and facet in df.columns
    ]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


# ---------------------------------------------------------------------------
# Every selection at once


def _for_all_selections(filters: DataFrame, figures: Callable[[SelectionBlock], DataFrame], schema: str | T.StructType) -> DataFrame:
    """The rows of ``figures`` for every block of selections."""
    parts = [figures(block) for block in selection_blocks(filters)]
    return reduce(DataFrame.unionByName, parts) if parts else filters.sparkSession.createDataFrame([], schema)


def cohort_measures(records: DataFrame, filters: DataFrame, label: str = LABEL) -> DataFrame:
    """Per (filter_id, label): n, smoking and exercise 'Yes' counts, sums and counts
    of the four consumption measures, over each selection's matching records.

    Labels keep their exact text; rows with a null label are kept as a group.
    """
    names = ADDITIVE_MEASURES
    combinations = materialize(records.groupBy(*FACETS, label).agg(*additive_measures()))

    def add_up(batches: Iterator[pa.RecordBatch], block: SelectionBlock) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(label).to_pylist(), dtype=object)
            measures = np.column_stack([batch.column(name).fill_null(0).to_numpy(zero_copy_only=False) for name in names]).astype(float)
            for start, accepted in block.accepted(batch):
                own = labels[start:start + len(accepted)]
                for value in set(own):
                    chosen = np.array([other == value for other in own])
                    added = accepted[chosen].T.astype(float) @ measures[start:start + len(accepted)][chosen]
                    totals[value] = totals.get(value, 0) + added
        for value, total in totals.items():
            found = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.ids[found]), pa.array([value] * len(found), pa.string())]
                + [pa.array(total[found, k] if name.endswith("_sum") else total[found, k].astype(np.int64)) for k, name in enumerate(names)],
                names=["filter_id", label, *names])

    kinds = ", ".join(f"{name} {'double' if name.endswith('_sum') else 'long'}" for name in names)
    schema = f"filter_id long, {label} string, {kinds}"
    return (_for_all_selections(filters, lambda block: combinations.mapInArrow(partial(add_up, block=block), schema), schema)
            .groupBy("filter_id", label).agg(*[F.sum(c).alias(c) for c in names]))


def cohort_class_share(records: DataFrame, filters: DataFrame, label: str = LABEL) -> DataFrame:
    """Per selection and non-null label: n, share among labelled matches, rank."""
    return share_of_measures(cohort_measures(records, filters, label), label, ["filter_id"])


def cohort_risk_profile(records: DataFrame, filters: DataFrame, label: str = LABEL) -> DataFrame:
    """Per selection and non-null label: the risk-profile columns."""
    return profile_of_measures(cohort_measures(records, filters, label), label, ["filter_id"])


def box_figures(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """n, quartiles, whiskers and outliers of each column of ``counts`` over ascending ``values``.

    Quartiles and whiskers are defined as in ``summaries.box_summary``; every column has a value.
    """
    upto = counts.cumsum(axis=0)
    n = upto[-1]
    quartiles = []
    for share in QUARTILES:
        place = share * (n - 1)
        below = np.floor(place)
        low, high = (values[(upto <= rank).sum(axis=0)] for rank in (below, np.ceil(place)))
        quartiles.append(np.where(low == high, low, (below + 1 - place) * low + (place - below) * high))
    reach = WHISKER_REACH * (quartiles[2] - quartiles[0])
    above, under = values[:, None] >= quartiles[0] - reach, values[:, None] <= quartiles[2] + reach
    lower = values[np.argmax((counts > 0) & above, axis=0)]
    upper = values[::-1][np.argmax(((counts > 0) & under)[::-1], axis=0)]
    return [n, *quartiles, lower, upper, (counts * ~(above & under)).sum(axis=0)]


def likely_ranges(low: np.ndarray, high: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which ranges of ascending values may hold a quartile or whisker, or are cut by a fence, per column of ``counts``.

    The ends of the ranges that hold the quartiles give bounds of both fences.
    """
    upto = counts.cumsum(axis=0)
    columns = np.arange(counts.shape[1])
    chosen = np.zeros(counts.shape, dtype=bool)
    bounds = []
    for share in QUARTILES:
        place = share * (upto[-1] - 1)
        first, last = ((upto <= rank).sum(axis=0) for rank in (np.floor(place), np.ceil(place)))
        chosen[first, columns] = chosen[last, columns] = True
        bounds.append((low[first], high[last]))
    (q1_least, q1_most), _, (q3_least, q3_most) = bounds
    # Interpolated quartiles may leave their bounds by a rounding error.
    slack = 1e-9 * (1 + abs(low).max() + abs(high).max())
    widest, narrowest = (WHISKER_REACH * reach for reach in (q3_most - q1_least, q3_least - q1_most))
    low, high = low[:, None], high[:, None]
    for least, most in ((q1_least - widest - slack, q1_most - narrowest + slack),
                        (q3_least + narrowest - slack, q3_most + widest + slack)):
        chosen |= (high >= least) & (low <= most)
        # A whisker may end at the next value beyond its fence's bounds.
        for beyond, step in ((low > most, 1), (high < least, -1)):
            found = (beyond & (counts > 0))[::step]
            nearest = found.argmax(axis=0)
            chosen[::step][nearest, columns] |= found[nearest, columns]
    return chosen & (counts > 0)


def value_ranges(values: DataFrame, groups: list[str]) -> DataFrame:
    """Rows of (.., groups, v) with ``low`` and ``high``, the ends of the range of their group's values that they fall into.

    There are about ``RANGES`` ranges in all; equal values share a range.
    """
    ordered = materialize(values.repartitionByRange(*groups, "v").withColumn("part", F.spark_partition_id()))
    rows = max(RANGE_ROWS, ordered.count() // RANGES)
    place = F.rank().over(Window.partitionBy("part", *groups).orderBy("v")) - 1
    within = Window.partitionBy("part", *groups, "range")
    return materialize(ordered.withColumn("range", F.floor(place / rows))
                       .withColumns({"low": F.min("v").over(within), "high": F.max("v").over(within)}).drop("part", "range"))


def _codes(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct tuple of the columns, and the number of each row's tuple."""
    code = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        own = column.dictionary_encode()
        code = code * (len(own.dictionary) + 1) + own.indices.fill_null(len(own.dictionary)).to_numpy(zero_copy_only=False)
        first, code = np.unique(code, return_index=True, return_inverse=True)[1:]
    return first, code


def _add_up(pieces: pa.Table, name: str = "v") -> tuple[np.ndarray, np.ndarray]:
    """Ascending values, and the counts of each value for every selection of a chunk, summed over pieces."""
    parts = [(np.frombuffer(v), np.frombuffer(places, dtype=np.int64), np.frombuffer(counts, dtype=np.int64))
             for v, places, counts in zip(*(pieces[c].to_pylist() for c in (name, "places", "counts")))]
    values = np.unique(np.concatenate([v for v, _, _ in parts]))
    total = np.zeros((len(values), CHUNK), dtype=np.int64)
    for v, places, counts in parts:
        total[np.ix_(np.searchsorted(values, v), places)] += counts.reshape(len(v), len(places))
    return values, total


def cohort_box_summary(records: DataFrame, filters: DataFrame, keys: list[str] | None = None,
                       value: str = "bmi") -> DataFrame:
    """Per selection: box-plot figures of a measure per group of non-null keys.

    Selections that differ only in facets among the keys have the same figures in
    every group that they accept, so figures are found once for each distinct choice of the
    other facets.  Each group's values are split into ranges.  Records are first
    counted per range; a second look counts single values, for each selection only in
    the few ranges that may hold its quartiles, whiskers or fences.
    """
    keys = keys or ["age_category", LABEL]
    groups = [f"_g_{k}" for k in keys]
    facets = [facet for facet in FACETS if facet not in keys]
    own = [facet for facet in FACETS if facet in keys]
    no_list = F.array().cast("array<string>")
    wanted = filters.select("filter_id", *[
        F.array_sort(F.array_distinct(F.array_compact(F.coalesce(facet, no_list)))).alias(f"_l_{facet}") for facet in FACETS])
    lists = [f"_l_{facet}" for facet in facets]
    choices = materialize(wanted.select(*lists).distinct().withColumn("choice", F.monotonically_increasing_id()))

    v = usable(value)
    present = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys), v.isNotNull())
    cells = value_ranges(
        records.where(present).select(*facets, *[F.col(k).alias(g) for k, g in zip(keys, groups)], v.alias("v"))
        .groupBy(*facets, *groups, "v").agg(F.count(F.lit(1)).alias("c")), groups)
    coarse = materialize(cells.groupBy(*facets, *groups, "low", "high").agg(F.sum("c").alias("c"))
                         .repartition(*groups, *facets).sortWithinPartitions(*groups, *facets))
    names = ", ".join(f"{k} string" for k in keys)
    figures = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    schema = f"filter_id long, {names}, " + ", ".join(f"{name} {'long' if name[0] == 'n' else 'double'}" for name in figures)
    piece = f"{names}, chunk long, v binary, places binary, counts binary"

    def accepted_by(block: SelectionBlock, rows: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([accepted for _, accepted in block.accepted(rows)])

    def count_ranges(batches: Iterator[pa.RecordBatch], block: SelectionBlock) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}

        def written() -> Iterator[pa.RecordBatch]:
            by_group: dict[tuple, list] = {}
            for (*group, low, high), total in totals.items():
                by_group.setdefault(tuple(group), []).append((low, high, total))
            for group, ranges in by_group.items():
                low, high = (np.array([r[end] for r in ranges]).tobytes() for end in (0, 1))
                counts = np.stack([r[2] for r in ranges]).astype(np.int64)
                starts = range(0, len(block.ids), CHUNK)
                own = [counts[:, start:start + CHUNK] for start in starts]
                yield pa.RecordBatch.from_pydict({
                    **{k: pa.array([text] * len(own), pa.string()) for k, text in zip(keys, group)},
                    "chunk": pa.array(starts, pa.int64()), "v": [low] * len(own), "high": [high] * len(own),
                    "places": [np.arange(c.shape[1]).tobytes() for c in own], "counts": [c.tobytes() for c in own]})
            totals.clear()

        for batch in batches:
            if not batch.num_rows:
                continue
            ranges, in_range = _codes([batch.column(c) for c in [*groups, "low"]])
            answers, answer = _codes([batch.column(c) for c in facets])
            counts = np.zeros((len(ranges), len(answers)))
            counts[in_range, answer] = batch.column("c").to_numpy()
            added = counts @ accepted_by(block, batch.take(pa.array(answers))).astype(float)
            ends = batch.select([*groups, "low", "high"]).take(pa.array(ranges))
            for place, total in zip(zip(*(column.to_pylist() for column in ends.columns)), added):
                if place in totals:
                    totals[place] += total
                else:
                    totals[place] = total.copy()
            if len(totals) > HELD_RANGES:
                yield from written()
        yield from written()

    def choose(group: pa.Table) -> pa.Table:
        """Requests for single values (``low`` is set), and the counts of all other ranges."""
        low, counts = _add_up(group)
        ends = dict(zip(np.frombuffer(b"".join(group["v"].to_pylist())), np.frombuffer(b"".join(group["high"].to_pylist()))))
        high = np.array([ends[start] for start in low])
        found = np.flatnonzero(counts.any(axis=0))
        counts = counts[:, found]
        chosen = likely_ranges(low, high, counts) if len(found) else counts > 0
        asked = np.flatnonzero(chosen.any(axis=1))
        n = len(asked) + 1
        return pa.table({
            **{k: pa.array([group[k][0].as_py()] * n, pa.string()) for k in keys},
            "chunk": pa.array([group["chunk"][0].as_py()] * n, pa.int64()), "low": pa.array([None, *low[asked]], pa.float64()),
            "v": pa.array([low.tobytes()] + [None] * len(asked), pa.binary()),
            "places": pa.array([found.tobytes(), *(found[chosen[r]].tobytes() for r in asked)], pa.binary()),
            "counts": pa.array([np.where(chosen, 0, counts).tobytes()] + [None] * len(asked), pa.binary())})

    def count_values(rows: pa.Table, requests: pa.Table, block: SelectionBlock) -> pa.Table:
        """The counts of a range's single values, for the selections that ask for them."""
        if not rows.num_rows or not requests.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in
                             [*((k, pa.string()) for k in keys), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("v", "places", "counts"))]})
        rows = rows.sort_by("v").combine_chunks()
        batch = rows.to_batches()[0]
        values, first = np.unique(batch.column("v").to_numpy(), return_index=True)
        answers, answer = _codes([batch.column(c) for c in facets])
        places = [np.frombuffer(asked, dtype=np.int64) for asked in requests["places"].to_pylist()]
        chunks = requests["chunk"].to_pylist()
        asking = np.concatenate([chunk + asked for chunk, asked in zip(chunks, places)])
        accepted = accepted_by(block, batch.take(pa.array(answers)))[:, asking]
        weights = batch.column("c").to_numpy()[:, None]
        counts = np.concatenate([np.add.reduceat(accepted[:, start:start + CHUNK][answer] * weights, first, axis=0)
                                 for start in range(0, len(asking), CHUNK)], axis=1)
        parts = np.split(counts, np.cumsum([len(asked) for asked in places])[:-1], axis=1)
        return pa.table({**{k: requests[k] for k in keys}, "chunk": requests["chunk"], "v": pa.array([values.tobytes()] * len(parts), pa.binary()),
                         "places": requests["places"], "counts": pa.array([part.tobytes() for part in parts], pa.binary())})

    def summarise(group: pa.Table, block: SelectionBlock) -> pa.Table:
        values, counts = _add_up(group)
        found = np.flatnonzero(counts.any(axis=0))
        ids = block.ids[group["chunk"][0].as_py() + found]
        boxes = box_figures(values, counts[:, found])
        return pa.table([pa.array(ids), *(pa.array([group[k][0].as_py()] * len(ids), pa.string()) for k in keys),
                         *map(pa.array, boxes)], names=["filter_id", *keys, *figures])

    def boxes(block: SelectionBlock) -> DataFrame:
        counted = coarse.mapInArrow(partial(count_ranges, block=block), f"{names}, chunk long, v binary, high binary, places binary, counts binary")
        known = materialize(counted.groupBy(*keys, "chunk").applyInArrow(choose, f"{names}, chunk long, low double, v binary, places binary, counts binary"))
        single = (cells.groupBy(*groups, "low").cogroup(known.where(F.col("low").isNotNull()).groupBy(*keys, "low"))
                  .applyInArrow(lambda rows, requests: count_values(rows, requests, block), piece))
        return (known.where(F.col("low").isNull()).drop("low").unionByName(single)
                .groupBy(*keys, "chunk").applyInArrow(lambda group: summarise(group, block), schema))

    selections = choices.select(F.col("choice").alias("filter_id"), *[
        F.col(f"_l_{facet}").alias(facet) if facet in facets else no_list.alias(facet) for facet in FACETS])
    found = _for_all_selections(selections, boxes, schema).withColumnRenamed("filter_id", "choice")
    accepts = reduce(lambda a, b: a & b, ((F.size(f"_l_{k}") == 0) | F.array_contains(f"_l_{k}", F.col(k)) for k in own), F.lit(True))
    return (found.join(wanted.join(choices, lists).select("filter_id", "choice", *[f"_l_{k}" for k in own]), "choice")
            .where(accepts).select("filter_id", *keys, *figures))


def cohort_latest_rows(records: DataFrame, filters: DataFrame, n: int = 50,
                       columns: list[str] | None = None) -> DataFrame:
    """Per selection: its n most recently arrived matching records, ranked.

    Candidates are the latest n rows of each facet combination, since a
    selection's latest rows are always among them.  They are found once and written
    for all blocks of selections.  Each task goes through its candidates from the
    newest on, hands every selection its first n, and then no longer looks at it.
    """
    columns = columns or LATEST_COLUMNS
    order = [F.col("arrived_at").desc(), F.col("record_id").desc()]
    needed = list(dict.fromkeys([*columns, "arrived_at", "record_id", *FACETS]))
    within = Window.partitionBy(*FACETS).orderBy(*order)
    candidates = materialize(records.select(*needed).withColumn("_place", F.row_number().over(within))
                             .where(F.col("_place") <= n).drop("_place")).sortWithinPartitions(*order)
    kept = list(dict.fromkeys([*columns, "arrived_at", "record_id"]))

    def take_latest(batches: Iterator[pa.RecordBatch], block: SelectionBlock) -> Iterator[pa.RecordBatch]:
        taken = np.zeros(len(block.ids), dtype=np.int32)
        for batch in batches:
            if (taken >= n).all():
                continue
            for start, accepted in block.accepted(batch):
                waiting = np.flatnonzero(taken < n)
                accepted = accepted[:, waiting]
                reached = taken[waiting] + np.cumsum(accepted, axis=0, dtype=np.int32)
                at, selection = np.nonzero(accepted & (reached <= n))
                taken[waiting] = reached[-1]
                places = pa.array(start + at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block.ids[waiting[selection]]), *(batch.column(name).take(places) for name in kept)], names=["filter_id", *kept])

    schema = T.StructType([T.StructField("filter_id", T.LongType()), *(candidates.schema[name] for name in kept)])
    latest = Window.partitionBy("filter_id").orderBy(*order)
    return (_for_all_selections(filters, lambda block: candidates.mapInArrow(partial(take_latest, block=block), schema), schema)
            .withColumn("rank", F.row_number().over(latest).cast("int")).where(F.col("rank") <= n)
            .select("filter_id", "rank", *columns))
