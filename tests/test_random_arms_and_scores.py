"""The calibration against single coin tosses, and trial scores against the same model fitted plainly."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from armscope import jobs
from armscope.analysis import Analysis
from armscope.operators.calibration import scorecard_calibration
from armscope.operators.scorecard import overall_units

NOW = dt.datetime(2026, 4, 13)


def test_calibration_matches_coin_tosses(spark, data_root):
    a = Analysis.from_folder(spark, f"{data_root}/sf0.01")
    rows = {r.metric_name: r for r in scorecard_calibration(a.entities, a.properties).collect()}
    units = overall_units(a.entities, a.properties).where("treatment IN ('ca', 'va')").toPandas()
    codes = units["entity_id"].astype("category").cat.codes.to_numpy()
    rng = np.random.default_rng(11)
    values = units["ltv"].astype(float).fillna(0).to_numpy()
    flags = units["sub_converted"].to_numpy(dtype=float)
    user = units["user_id"].notna().to_numpy()
    found = defaultdict(list)
    for _ in range(1000):
        side = rng.integers(0, 2, codes.max() + 1)[codes] == 1
        means, errors = [], []
        for group in (side, ~side):
            p = flags[group].mean()
            size = len(np.unique(codes[group & user]))
            means.append((p, values[group].mean()))
            errors.append((p * (1 - p) / len(np.unique(codes[group])), values[group].var() / size))
        for i, name in enumerate(("sub_conversion", "ltv")):
            found[name].append((means[1][i] - means[0][i], math.sqrt(errors[0][i] + errors[1][i])))
    for name, runs in found.items():
        deltas, errors = np.array(runs).T
        assert rows[name].runs == 1000
        assert rows[name].se_ratio == pytest.approx(errors.mean() / deltas.std(), rel=0.12)
        assert rows[name].false_positive_rate == pytest.approx((np.abs(deltas) > 1.96 * errors).mean(), abs=0.03)


def test_calibration_without_entities(spark, data_root):
    a = Analysis.from_folder(spark, f"{data_root}/sf0.001")
    rows = scorecard_calibration(a.entities.limit(0), a.properties).collect()
    assert len(rows) == 4 and {(r.runs, r.se_ratio, r.false_positive_rate) for r in rows} == {(0, None, None)}


def _plain_scores(milestones, properties) -> dict[str, float]:
    start, bought = {}, set()
    for m in milestones:
        if m.user_id and m.free_trial_started_at:
            start[m.user_id] = min(start.get(m.user_id, m.free_trial_started_at), m.free_trial_started_at)
        if m.user_id and m.subscription_started_at and m.subscription_started_at < NOW:
            bought.add(m.user_id)
    train = [p for p in properties if p.user_id in start and start[p.user_id] < NOW - dt.timedelta(days=8)]
    texts = [(c, v) for c in ("attribution_source", "external_auth_provider") for v in sorted({p[c] for p in train} - {None})]

    def features(rows):
        events = [p.count_events_in_first_1_day_of_trial for p in rows]
        numbers = [[math.nan if e is None else math.log1p(max(e, 0)) for e in events], [math.nan if p.has_promo_code is None else float(p.has_promo_code) for p in rows]]
        return np.array([*numbers, *[[float(p[c] == v) for p in rows] for c, v in texts]]).T

    x = features(train)
    means = np.nanmean(x, axis=0)
    x = np.where(np.isnan(x), means, x)
    spread = x.std(axis=0)
    use = spread > 1e-12
    x = np.column_stack([np.ones(len(x)), ((x - means) / np.where(use, spread, 1))[:, use]])
    y = np.array([float(p.user_id in bought) for p in train])
    penalty = np.full(x.shape[1], 0.01)
    penalty[0] = 0
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (p - y) / len(y) + penalty * beta
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), slope)
    week, day = NOW - dt.timedelta(days=7), NOW - dt.timedelta(days=1)
    wait = [p for p in properties if p.user_id in start and week <= start[p.user_id] <= day and p.user_id not in bought]
    z = features(wait)
    z = ((np.where(np.isnan(z), means, z) - means) / np.where(use, spread, 1))[:, use]
    by_user = defaultdict(list)
    for row, p in zip(wait, 1 / (1 + np.exp(-beta[0] - z @ beta[1:]))):
        by_user[row.user_id].append(p)
    return {user: float(np.mean(p)) for user, p in by_user.items()}


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_trial_scores_match_the_plain_optimum(spark, data_root, scratch, sample):
    a = Analysis.from_folder(spark, f"{data_root}/{sample}")
    expected = _plain_scores(a.milestones.collect(), a.properties.collect())
    rows = jobs.trial_subscription_scores(spark, f"{data_root}/{sample}", output=scratch).collect()
    assert {r.user_id: r.p_subscribe for r in rows} == pytest.approx(expected, abs=1e-5)
    assert len(rows) == len(expected) > 0
