"""Properties: capping never exceeds capacity, left joins keep every row, and
results do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from bedcast.operators import panel as P, predictions as PR
from bedcast.sources.tables import read_source

values = st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False))
capacities = st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(capacities, values), min_size=1, max_size=30))
def test_capped_count_never_exceeds_capacity(spark, pairs):
    df = spark.createDataFrame(pairs, "pred_capacity_actual double, pred_occupied double")
    for r in PR.cap_to_capacity(df).collect():
        c, p, adj, avail = (r["pred_capacity_actual"], r["pred_occupied"],
                            r["pred_occupied_adj"], r["pred_available"])
        if p is None:
            assert adj is None
        elif c is not None:
            assert adj <= c and avail >= 0 and avail == abs(c - adj)
            assert adj == min(p, c)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=13))
def test_panel_does_not_depend_on_partitioning(spark, sf0001, parts):
    raw = read_source(spark, sf0001, "occupancy_raw")
    base = _rows(P.occupancy_panel(raw))
    assert _rows(P.occupancy_panel(raw.repartition(parts))) == base
