"""Time from earliest exposure to each funnel step: counts and means exact, quantiles within rank error."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from armscope import jobs
from armscope.operators import funnel

from .compare import duckdb_rows


def _within_rank(sorted_values, value, p, accuracy):
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, value - 1e-9)
    at_most = bisect.bisect_right(sorted_values, value + 1e-9)
    slack = n / accuracy + 1
    return at_most > below and below - slack <= p * n <= at_most + slack


def test_time_to_convert_matches_sql(spark, data_root):
    for sample in ("sf0.01", "odd"):
        folder = f"{data_root}/{sample}"
        _, rows = duckdb_rows(folder, funnel.TIME_TO_CONVERT_SQL)
        expected = {(r[0], r[1], r[2]): r for r in rows}
        got = {(r.treatment, r.step, r.clock_ok): r for r in jobs.time_to_convert(spark, folder).collect()}
        assert set(got) == set(expected)
        for key, (_, _, _, n_reached, n_before, n_timed, mean, sorted_hours) in expected.items():
            r = got[key]
            assert (r.n_reached, r.n_before_exposure, r.n_timed) == (n_reached, n_before, n_timed)
            if n_timed == 0:
                assert r.mean_hours is None and r.median_hours is None
                continue
            assert math.isclose(r.mean_hours, mean, rel_tol=1e-9, abs_tol=1e-9)
            assert _within_rank(sorted_hours, r.median_hours, 0.5, 10000)
            assert _within_rank(sorted_hours, r.p90_hours, 0.9, 10000)


def test_time_to_convert_hand_built(spark):
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    entities = spark.createDataFrame(
        [("u1", "ca", t0), ("u2", "ca", t0), ("b3", "va", None), ("u4", "va", t0), ("u6", "ca", dt.datetime(1970, 1, 1))],
        "entity_id string, treatment string, first_exposed_at timestamp_ntz",
    )
    hour = dt.timedelta(hours=1)
    milestones = spark.createDataFrame(
        [
            ("b1", "u1", t0 - hour, t0 + 2 * hour, None, None),  # verified before exposure
            ("b9", "u1", None, t0 + 5 * hour, None, None),  # a later trial row: the earliest counts
            ("b2", "u2", t0 + 30 * hour, None, None, None),
            ("b3", None, t0, None, None, None),  # exposure time unknown
            ("b5", "u5", t0, t0, t0, None),  # never exposed: not an entity
            ("b6", "u6", t0, None, None, None),  # exposed by a reset clock
        ],
        "anonymous_id string, user_id string, user_verified_at timestamp_ntz, "
        "free_trial_started_at timestamp_ntz, subscription_started_at timestamp_ntz, "
        "subscription_refunded_at timestamp_ntz",
    )
    rows = funnel.time_to_convert(entities, milestones).collect()
    assert [(r.treatment, r.step, r.n_reached) for r in rows if not r.clock_ok] == [("ca", "ver", 1)]
    got = {(r.treatment, r.step): r for r in rows if r.clock_ok}
    assert set(got) == {("ca", "ver"), ("ca", "ft"), ("va", "ver")}
    ver = got[("ca", "ver")]
    assert (ver.n_reached, ver.n_before_exposure, ver.n_timed) == (2, 1, 1)
    assert ver.mean_hours == 30.0 and ver.median_hours == 30.0
    assert got[("ca", "ft")].median_hours == 2.0
    va = got[("va", "ver")]
    assert (va.n_reached, va.n_before_exposure, va.n_timed, va.mean_hours) == (1, 0, 0, None)
