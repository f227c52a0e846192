"""Visits, spelling variants and quantile differences against plain restatements."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from armscope import jobs
from armscope.experiment import Experiment
from armscope.operators import names, quantiles, visits
from armscope.plans.storage import KeyedTable, newest
from armscope.sources.readers import read_inputs
from armscope.streaming.jobs import ExposureVisits

from .compare import assert_same_rows


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_visits_in_any_order_and_replayed(spark, data_root, scratch, sample):
    folder = f"{data_root}/{sample}"
    exposures = read_inputs(spark, folder).exposures
    parts = exposures.randomSplit([0.5, 0.3, 0.2], seed=5)
    state = ExposureVisits(spark, scratch)
    for version, part in enumerate([parts[2], parts[0], parts[2], parts[1]]):
        state.merge(part, version)
    state.merge(parts[1], 3)
    assert_same_rows(state.read(), folder, visits.VISITS_SQL, rel=0, abs_tol=0)
    undated = exposures.where("exposed_at IS NULL").distinct()
    assert sorted(map(str, state.undated.read(exposures.schema).collect())) == sorted(map(str, undated.collect()))


def test_a_late_exposure_joins_visits_across_midnight(spark, scratch):
    rows = [("b", "ca", None, "2026-03-02 23:40:00", None), ("b", "va", None, "2026-03-03 00:20:00", "mail"), ("b", None, None, "2026-03-03 00:50:00", "ad")]
    late = [("b", "ca", None, "2026-03-03 00:00:00", "zine"), ("b", "ca", None, "2026-03-03 00:00:00", "news")]
    table = lambda r: spark.createDataFrame(r, "anonymous_id string, treatment string, client_platform string, at string, utm_source string").selectExpr(
        "anonymous_id", "treatment", "client_platform", "CAST(at AS TIMESTAMP_NTZ) AS exposed_at", "utm_source"
    )
    state = ExposureVisits(spark, scratch)
    state.merge(table(rows), 0)
    assert {(r.n_exposures, r.n_arms, r.utm_source) for r in state.read().collect()} == {(1, 0, "ad"), (1, 1, "mail"), (1, 1, None)}
    state.merge(table(late), 1)
    assert sorted((r.n_exposures, r.n_arms, r.utm_source) for r in state.read().collect()) == [(1, 0, "ad"), (4, 2, "news")]


def test_a_first_batch_is_read_without_searching_the_empty_state(spark, scratch, monkeypatch):
    rows = [("b", "ca", None, "2026-03-02 10:00:00", "mail"), ("b", "ca", None, "2026-03-02 10:00:00", "mail"), ("b", "va", None, "2026-03-02 10:29:00", None),
            (None, "ca", None, "2026-03-02 10:00:00", None), ("c", "ca", None, None, None), ("c", "ca", None, None, None)]
    exposures = spark.createDataFrame(rows, "anonymous_id string, treatment string, client_platform string, at string, utm_source string").selectExpr(
        "anonymous_id", "treatment", "client_platform", "CAST(at AS TIMESTAMP_NTZ) AS exposed_at", "utm_source")
    state = ExposureVisits(spark, scratch)
    with monkeypatch.context() as first:
        for search in ("of", "read", "merge"):
            first.setattr(KeyedTable, search, None)
        state.merge(exposures, 0)
    for version in (1, 1):  # the same rows again, and a replay
        found = [(r.anonymous_id, str(r.visit_start), str(r.visit_end), r.n_exposures, r.n_arms, r.utm_source) for r in state.read().collect()]
        assert found == [("b", "2026-03-02 10:00:00", "2026-03-02 10:29:00", 2, 2, "mail")]  # exposures without a browser make no visit
        assert state.undated.read(exposures.schema).count() == 1
        state.merge(exposures, version)


def _plain_groups(counts: dict[str, int]) -> tuple[dict[str, str], set[frozenset]]:
    form = {v: re.sub(r"\s+", " ", v.lower()).strip() for v in counts}
    pieces = {v: {f" {f} "[k : k + 3] for k in range(len(f))} for v, f in form.items()}
    group = {v: {v} for v in counts}
    alike = set()
    for a, b in itertools.combinations(counts, 2):
        if form[a] == form[b] or 5 * len(pieces[a] & pieces[b]) >= 3 * len(pieces[a] | pieces[b]) > 0:
            alike.add(frozenset((a, b)))
            merged = group[a] | group[b]
            for v in merged:
                group[v] = merged
    return {v: min(g, key=lambda x: (-counts[x], x.encode())) for v, g in group.items()}, alike


def test_name_groups_against_all_pairs(spark):
    counts = {"facebook": 5, "Facebook": 5, "face book": 1, " facebook\u00a0": 2, "facebooks": 1, "tiktok": 3, "tik tok": 9, "tiktok ads": 1, "a": 1, "A": 2, "": 1, " ": 1, "caf\u00e9": 1, "cafe": 1, "podcast": 4, "podcasts": 4, "my podcast": 1}
    table = spark.createDataFrame([(v,) for v, n in counts.items() for _ in range(n)] + [(None,)], "source string")
    groups, pairs = names.name_groups(names.value_counts({"source": table}))
    expected, alike = _plain_groups(counts)
    assert {r.value: (r.n_rows, r.group_name) for r in groups.collect()} == {v: (n, expected[v]) for v, n in counts.items()}
    assert {frozenset((r.value, r.other)) for r in pairs.collect()} <= alike


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_campaign_names_of_the_samples(spark, data_root, scratch, sample):
    inputs = read_inputs(spark, f"{data_root}/{sample}")
    got = jobs.similar_campaign_names(spark, f"{data_root}/{sample}", scratch).collect()
    for field, table in (("utm_source", inputs.exposures), ("user_reported_attribution", inputs.user_properties)):
        counts = {r[0]: r[1] for r in table.groupBy(field).count().collect() if r[0] is not None}
        assert {r.value: r.group_name for r in got if r.field == field} == _plain_groups(counts)[0]
    assert newest(spark, f"{scratch}/pairs").columns == ["field", "value", "other", "similarity"]


def test_quantile_difference_against_plain_redraws(spark):
    draw = np.random.default_rng(4)
    rows = [(f"{arm}{u}", arm, float(v)) for arm, n, top in (("ca", 900, 60), ("va", 700, 90)) for u in range(n) for v in draw.integers(0, top, size=1 + (u % 5 == 0))]
    users = spark.createDataFrame(rows + [("x", "ca", None), ("y", "other", 5.0)], "user_id string, treatment string, ltv double")
    got = {r.quantile: r for r in quantiles.ltv_quantile_difference(users).collect()}
    swapped = {r.quantile: r for r in quantiles.ltv_quantile_difference(users, experiment=Experiment("va", "ca")).collect()}
    held = {arm: [np.array([v for _, v in g]) for _, g in itertools.groupby(((u, v) for u, a, v in rows if a == arm), key=lambda x: x[0])] for arm in ("ca", "va")}
    for q, r in got.items():
        exact = [np.quantile(np.concatenate(held[arm]), q) for arm in ("ca", "va")]
        assert (r.num_customers_ctrl, r.num_customers_test) == (900, 700)
        assert [r.ltv_ctrl, r.ltv_test, r.raw_delta] == pytest.approx([*exact, exact[1] - exact[0]])
        redrawn = lambda arm: np.quantile(np.concatenate([held[arm][k] for k in draw.integers(0, len(held[arm]), len(held[arm]))]), q)
        shifts = np.array([redrawn("va") - redrawn("ca") for _ in range(3000)])
        for bound, at in ((r.ci_lower, 0.025), (r.ci_upper, 0.975)):
            assert (shifts < bound).mean() <= at + 0.015 and (shifts <= bound).mean() >= at - 0.015
        s = swapped[q]
        assert (s.raw_delta, s.ci_lower, s.ci_upper) == (-r.raw_delta, -r.ci_upper, -r.ci_lower)


def test_quantile_difference_with_an_empty_arm(spark):
    users = spark.createDataFrame([("a", "ca", 3.0)], "user_id string, treatment string, ltv double")
    assert [tuple(r) for r in quantiles.ltv_quantile_difference(users).collect()] == [(q, 1, 0, 3.0, None, None, None, None) for q in (0.5, 0.95)]
