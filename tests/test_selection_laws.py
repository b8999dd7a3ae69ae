"""Laws of saved selections, on generated records and selections (made-up values)."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cardioscope.operators import cohorts
from cardioscope.schema import FACETS

VALUES = ["Yes", "No", "yes", "", None]
LISTED = ["Yes", "No", "yes", ""]


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FACETS) + ", record_id long")


record_rows = st.lists(st.tuples(*[st.sampled_from(VALUES) for _ in FACETS]), min_size=1, max_size=30)
selections = st.dictionaries(st.sampled_from(FACETS), st.lists(st.sampled_from(LISTED), max_size=3), max_size=4)


def _ids(df):
    return {r.record_id for r in df.select("record_id").collect()}


@settings(max_examples=15, deadline=None)
@given(rows=record_rows, selection=selections, facet=st.sampled_from(FACETS), value=st.sampled_from(LISTED))
def test_adding_values_and_facets(spark, rows, selection, facet, value):
    df = _frame(spark, [r + (i,) for i, r in enumerate(rows)])
    clean = {f: v for f, v in selection.items() if v}
    base = _ids(cohorts.facet_filter(df, clean))
    brute = {i for i, r in enumerate(rows)
             if all(r[FACETS.index(f)] is not None and r[FACETS.index(f)] in v for f, v in clean.items())}
    assert base == brute
    if facet in clean:
        wider = dict(clean, **{facet: clean[facet] + [value]})
        assert base <= _ids(cohorts.facet_filter(df, wider))
    else:
        narrower = dict(clean, **{facet: [value]})
        assert _ids(cohorts.facet_filter(df, narrower)) <= base
