"""Property tests on generated experiments (made-up browsers, users and arms)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armscope.operators import inference

browsers = st.sampled_from([f"a{i}" for i in range(6)])
users = st.one_of(st.none(), st.sampled_from([f"u{i}" for i in range(4)]))
arms = st.one_of(st.none(), st.sampled_from(["ca", "va", "vb"]))
times = st.one_of(st.none(), st.integers(1, 5).map(lambda d: dt.datetime(2024, 1, d)))
platforms = st.one_of(st.none(), st.sampled_from(["web", "mobile_web"]))

exposure_rows = st.lists(st.tuples(browsers, arms, platforms, times, st.none()), min_size=1, max_size=12)
milestone_rows = st.lists(st.tuples(browsers, users, times, times, times, times), max_size=8)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(0, 1)), min_size=1, max_size=8))
def test_fdr_rejections_are_a_prefix_of_sorted_pvalues(spark, pvalues):
    df = spark.createDataFrame([(f"m{i}", p) for i, p in enumerate(pvalues)], "metric_name string, p_value double")
    rows = inference.fdr_control(df).collect()
    present = sorted((r.p_value, r.rejected) for r in rows if r.p_value is not None)
    flags = [rejected for _, rejected in present]
    assert flags == sorted(flags, reverse=True)
    assert not any(r.rejected for r in rows if r.p_value is None)
