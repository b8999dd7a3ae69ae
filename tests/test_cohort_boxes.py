"""Box plots of all saved selections, found by way of ranges of values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardioscope.operators import cohorts, summaries
from cardioscope.schema import FACETS, LABEL


@pytest.mark.parametrize("seed", range(20))
def test_few_ranges_decide_a_box_plot(seed):
    # Made-up measures with long tails, many gaps and some selections of very few records.
    rng = np.random.default_rng(seed)
    values = np.unique(rng.choice([0.01, 3.0, 100.0], 4000) * rng.standard_normal(4000))
    counts = rng.poisson(rng.choice([0.002, 0.05, 1.0, 30.0], 40), (len(values), 40))
    counts = counts[:, counts.any(axis=0)]
    first = np.arange(0, len(values), 20)
    low, high = values[first], values[np.minimum(first + 20, len(values)) - 1]
    in_ranges = np.add.reduceat(counts, first, axis=0)
    chosen = cohorts.likely_ranges(low, high, in_ranges)
    assert chosen.mean() < 0.2
    known = np.where(chosen.repeat(20, axis=0)[:len(values)], counts, 0)
    known[first] += np.where(chosen, 0, in_ranges)
    assert np.array_equal(cohorts.box_figures(values, known), cohorts.box_figures(values, counts))


def test_box_plots_of_every_selection(spark, monkeypatch):
    """The figures are those of each selection alone; selections that differ only in age bands are counted once."""
    # Made-up answers, some of them missing.
    answers = {"age_category": ["18-24", "80+", "unknown", None], "sex": ["Male", "Female", None], LABEL: ["Yes", "No", None]}
    records = spark.range(6000).select(
        *(F.array(*map(F.lit, answers.get(name, ["Yes", "No", "no"])))[F.pmod(F.xxhash64("id", F.lit(name)), F.lit(3)).cast("int")].alias(name)
          for name in [*FACETS, LABEL]),
        F.round(25 + 200 / (F.pmod(F.xxhash64("id"), F.lit(997)) - 400.5), 2).alias("bmi"))
    lists = {1: {"sex": ["Male", "Male"]}, 2: {"sex": ["Male", None], "age_category": ["18-24", "80+"]},
             3: {"age_category": ["unknown"], "sex": ["Male"]}, 4: {"diabetes": ["Yes"], "age_category": ["no such band"]}}
    filters = spark.createDataFrame([(i, *(own.get(facet) for facet in FACETS)) for i, own in lists.items()],
                                    "filter_id long, " + ", ".join(f"{facet} array<string>" for facet in FACETS))
    indexed = []
    blocks = cohorts.selection_blocks
    monkeypatch.setattr(cohorts, "selection_blocks", lambda rows: indexed.extend(found := list(blocks(rows))) or found)
    monkeypatch.setattr(cohorts, "RANGE_ROWS", 10)
    monkeypatch.setattr(cohorts, "HELD_RANGES", 20)
    got = cohorts.cohort_box_summary(records, filters).collect()
    assert [len(block.ids) for block in indexed] == [2]
    for i in lists:
        alone = summaries.box_summary(cohorts.facet_filter(records, cohorts.selection_of(filters, i)), ["age_category", LABEL])
        expected = {tuple(row)[:2]: tuple(row)[2:] for row in alone.collect()}
        own = {tuple(row)[1:3]: tuple(row)[3:] for row in got if row.filter_id == i}
        assert own.keys() == expected.keys() and bool(own) == (i < 4)
        assert all(own[key] == pytest.approx(expected[key]) for key in own)
