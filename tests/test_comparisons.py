"""Comparisons that go beyond one p-value: read every day, adjusted, and over waiting time."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from armscope import Analysis, jobs
from armscope.operators import adjusted, anytime, waiting

START = dt.datetime(2026, 3, 2)


# --- intervals that hold however often one looks ----------------------------------------


def test_values_are_those_at_the_moment(spark):
    at = lambda days: START + dt.timedelta(days=days)
    entities = spark.createDataFrame(
        [("u1", "u1", "ca", at(0)), ("u2", "u2", "ca", at(1)), ("b1", None, "va", at(0)), ("b2", None, "va", at(0)), ("b3", None, "vb", at(0)), ("b4", None, "va", None)],
        "entity_id string, user_id string, treatment string, first_exposed_at timestamp_ntz",
    )
    milestones = spark.createDataFrame(
        # Exactly at the moment counts, later doesn't.
        [("x", "u1", at(14), at(20), None, None), ("y", "u1", at(15), at(13), None, None), ("b1", None, at(15), None, None, None)],
        "anonymous_id string, user_id string, user_verified_at timestamp_ntz, free_trial_started_at timestamp_ntz, subscription_started_at timestamp_ntz, subscription_refunded_at timestamp_ntz",
    )
    history = spark.createDataFrame([("u1", at(3), at(14), 5.0), ("u1", at(14), None, 9.0), ("u2", at(16), None, 7.0)], "user_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, ltv double")
    rows = {(r.look_date, r.metric_name): r for r in anytime.anytime_scorecard(entities, milestones, history).collect()}
    assert len(rows) == 8
    first, second = at(14).date(), at(15).date()
    assert (rows[first, "ver_conversion"].avg_metric_value_ctrl, rows[first, "ver_conversion"].avg_metric_value_test) == (1.0, 0.0)
    assert rows[first, "ft_conversion"].avg_metric_value_ctrl == 1.0
    assert (rows[first, "ltv"].avg_metric_value_ctrl, rows[second, "ltv"].avg_metric_value_ctrl) == (9.0, 4.5)
    row = rows[second, "ltv"]
    assert (row.num_customers_ctrl, row.num_customers_test, row.raw_delta, row.decided) == (2, 2, -4.5, False)
    gained = 0.0025 * 2 * 2 / 4
    reach = math.sqrt(4.5**2 / 2) * math.sqrt((1 + 1 / gained) * (math.log(1 + gained) + 5.991465))
    assert row.ci_upper == pytest.approx(-4.5 + reach, rel=1e-6)
    assert rows[first, "ltv"].ci_lower is None


# --- least squares ------------------------------------------------------------------------


def least_squares(rows):
    """Effect of the test arm and its HC0 error from the full matrix of indicators."""
    platforms, sources = (sorted({r[k] for r in rows}, key=str) for k in (1, 2))
    x = np.array([[1.0, r[0] == "va", *(r[1] == p for p in platforms), *(r[2] == s for s in sources)] for r in rows], float)
    y = np.array([r[3] for r in rows])
    inverse = np.linalg.pinv(x.T @ x)
    fit = inverse @ x.T @ y
    meat = (x * ((y - x @ fit) ** 2)[:, None]).T @ x
    return fit[1], math.sqrt((inverse @ meat @ inverse)[1, 1])


# --- waiting time -------------------------------------------------------------------------


def plain_curves(times, days):
    day = 86_400_000_000
    surplus = spread = 0.0
    for t in sorted({t for _, t, event in times if event}):
        n, n1 = sum(u >= t for _, u, _ in times), sum(u >= t and arm == "va" for arm, u, _ in times)
        d, d1 = sum(u == t and e for _, u, e in times), sum(u == t and e and arm == "va" for arm, u, e in times)
        surplus += d1 - d * n1 / n
        spread += d * n1 / n * (1 - n1 / n) * (n - d) / (n - 1) if n > 1 else 0
    p = math.erfc(abs(surplus) / math.sqrt(2 * spread)) if spread else None
    rows = []
    for arm in ("ca", "va"):
        own = [(t, e) for a, t, e in times if a == arm]
        for k in range(days + 1):
            share = 1.0
            for t in {t for t, e in own if e and t <= k * day}:
                share *= 1 - sum(u == t and e for u, e in own) / sum(u >= t for u, _ in own)
            rows.append((arm, k, sum(t >= k * day for t, _ in own), sum(e and t <= k * day for t, e in own), share if own else None, p))
    return rows


@pytest.mark.parametrize("case", ["mixed", "all subscribe", "one arm", "none"])
def test_waiting_curves_equal_a_plain_estimate(spark, case):
    pick = random.Random(case)
    hour = 3_600_000_000
    times = [(pick.choice(["ca", "va"]), pick.choice([0, 24 * hour, 24 * hour + 1, 5 * hour, pick.randrange(120 * hour)]), pick.random() < 0.4) for _ in range(300)]
    times = {"mixed": times, "all subscribe": [(a, t, True) for a, t, _ in times], "one arm": [("ca", t, e) for _, t, e in times], "none": []}[case]
    got = waiting.waiting_curves(spark.createDataFrame(times, "treatment string, waited bigint, subscribed boolean"), 5)
    rows = sorted(map(tuple, got.collect()))
    assert len(rows) == 12
    for row, expected in zip(rows, plain_curves(times, 5)):
        assert row[:4] == expected[:4]
        assert row[4:] == tuple(None if x is None else pytest.approx(x, rel=1e-9) for x in expected[4:])


def test_waiting_times_from_the_tables(spark, data_root):
    a = Analysis.from_folder(spark, f"{data_root}/odd")
    rows = waiting.waiting_times(a.entities, a.milestones, jobs.STARTED, jobs.ENDED).collect()
    arms = a.entities.where(F.col("treatment").isin("ca", "va") & F.col("first_exposed_at").between(jobs.STARTED, jobs.ENDED)).count()
    assert 0 < len(rows) <= arms
    assert all(0 <= r.waited <= 42 * 86_400_000_000 for r in rows)
    assert {r.subscribed for r in rows} == {True, False}


# --- plans --------------------------------------------------------------------------------


def test_exposures_are_read_once(spark, data_root):
    a = Analysis.from_folder(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows shared shuffles before the query runs
    try:
        for table in (a.entities, a.sourced_entities, a.users):
            plan = table._jdf.queryExecution().executedPlan().toString()
            assert sum("FileScan parquet" in line and "/exposures.parquet" in line for line in plan.splitlines()) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
