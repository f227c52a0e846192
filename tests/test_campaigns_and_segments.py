"""Breaks in the assignment, segments, pooled effects and campaign credit against plain restatements."""

from __future__ import annotations

import datetime as dt
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from armscope.operators import breaks, credit, pooled, uplift

START = dt.datetime(2026, 3, 2)
UNITS = "entity_id string, treatment string, client_platform string, utm_source string, sub_converted int"


# --- breaks -------------------------------------------------------------------------------


def plain_cost(c, t):
    return -2 * sum(n * np.log(n / (c + t)) for n in (c, t) if n)


@pytest.mark.parametrize("seed", range(6))
def test_periods_are_the_best_of_all(seed):
    pick = random.Random(seed)
    ctrl, test = [[pick.choice([0, 0, 5, 30]) for _ in range(9)] for _ in range(2)]
    found = []
    for chosen in range(1 << 8):
        starts = [0, *(k + 1 for k in range(8) if chosen >> k & 1)]
        cost = sum(plain_cost(sum(ctrl[a:b]), sum(test[a:b])) for a, b in zip(starts, [*starts[1:], 9])) + 20 * (len(starts) - 1)
        found.append((round(cost, 9), len(starts), starts))
    assert breaks.best_periods(np.array(ctrl), np.array(test), 20) == min(found)[2]


def test_a_faulty_release_is_found(spark):
    pick = random.Random(4)
    rows = []
    for k in range(6000):
        at = START + dt.timedelta(minutes=pick.randrange(100 * 60))
        share = 0.9 if 40 <= (at - START).total_seconds() / 3600 < 52 else 0.5
        rows.append((str(k), "va" if pick.random() < share else "ca", at))
    late = [(i, "ca", at + dt.timedelta(hours=1)) for i, _, at in rows[:500]]
    odd = [("x", "vb", START), ("y", None, START), ("z", "ca", None), ("early", "ca", START - dt.timedelta(seconds=1)), ("both", "va", START), ("both", "ca", START)]
    exposures = spark.createDataFrame(rows + late + odd, "anonymous_id string, treatment string, exposed_at timestamp_ntz")
    end = START + dt.timedelta(hours=100)
    periods = breaks.assignment_breaks(exposures, START, end).collect()
    cuts = [(p.period_start - START).total_seconds() / 3600 for p in periods]
    assert len(cuts) == 3 and abs(cuts[1] - 40) <= 1 and abs(cuts[2] - 52) <= 1
    assert sum(p.browsers_ctrl + p.browsers_test for p in periods) == 6001
    shuffled = exposures.withColumn("treatment", F.when(F.crc32(F.col("anonymous_id").cast("binary")) % 2 == 0, "ca").otherwise("va"))
    assert breaks.assignment_breaks(shuffled, START, end).count() == 1
    assert breaks.assignment_breaks(exposures.limit(0), START, end).first().share_test is None


# --- segments -----------------------------------------------------------------------------


def plain_tree(rows):
    """Segments by recursion over the unit rows; returns the members' sizes and effect by platform and campaign."""

    def moments(part, half):
        out = []
        for arm in ("ca", "va"):
            own = [r[4] for r in part if r[1] == arm and zlib.crc32(r[0].encode()) % 2 == half]
            out.append((len(own), sum(own) / len(own) if own else 0))
        (nc, mc), (nt, mt) = out
        return nc, nt, mt - mc, (mc * (1 - mc) / nc + mt * (1 - mt) / nt if nc and nt else 0)

    def grow(part):
        best = None
        for trait in (2, 3):
            for value in sorted({r[trait] for r in part}, key=lambda v: (v is not None, (v or "").encode())):
                sides = [[r for r in part if (r[trait] == value) == inside] for inside in (True, False)]
                chosen = [moments(s, 0) for s in sides]
                if min(n for s in sides for half in (0, 1) for n in moments(s, half)[:2]) < 50 or min(m[3] for m in chosen) <= 0:
                    continue
                gain = (chosen[0][2] - chosen[1][2]) ** 2 / (chosen[0][3] + chosen[1][3])
                if gain >= 12 and (best is None or gain > best[0] + 1e-12):
                    best = (gain, sides)
        if best:
            return grow(best[1][0]) | grow(best[1][1])
        return {(r[2], r[3]): moments(part, 1)[:3] for r in part}

    return grow(rows)


def test_segments_equal_a_plain_search(spark, scratch):
    pick = random.Random(9)
    rows = []
    for k in range(9000):
        platform, source, arm = pick.choice(["web", "mobile", None]), pick.choice(["a", "b", "é", None]), pick.choice(["ca", "va"])
        lift = {("web", "a"): 0.35, ("mobile", "b"): -0.15}.get((platform, source), 0) * (arm == "va")
        rows.append((f"u{k}", arm, platform, source, int(pick.random() < 0.2 + lift)))
    units = spark.createDataFrame([*rows, ("other", "vb", "web", "only here", 1)], UNITS)
    counts, tree = uplift.grow_tree(uplift.unit_counts(units))
    got = {(r.client_platform, r.utm_source): (r.num_customers_ctrl, r.num_customers_test, pytest.approx(r.effect)) for r in uplift.segment_effects(counts).collect()}
    expected = plain_tree(rows)
    assert got == expected
    assert len({v[:2] for v in expected.values()}) > 2
    # A stored tree places new visitors where their like were.
    known = {(r.client_platform, r.utm_source): r.segment for r in counts.collect()}
    placed = uplift.place_visitors(units.where("treatment <> 'vb'"), tree).collect()
    assert all(r.segment == known[r.client_platform, r.utm_source] for r in placed)


def test_no_segments_by_chance(spark):
    pick = random.Random(10)
    rows = [(f"u{k}", pick.choice(["ca", "va"]), pick.choice(["web", "mobile"]), str(pick.randrange(8)), int(pick.random() < 0.3)) for k in range(5000)]
    counts, tree = uplift.grow_tree(uplift.unit_counts(spark.createDataFrame(rows, UNITS)))
    assert tree.isEmpty() and {r.segment for r in counts.collect()} == {"s"}
    none = uplift.grow_tree(uplift.unit_counts(spark.createDataFrame([], UNITS)))[0]
    assert uplift.segment_effects(none).count() == 0


# --- pooled effects -----------------------------------------------------------------------


@pytest.mark.parametrize("spread", [0.0, 0.15])
def test_pooled_effects_maximise_the_likelihood(spark, spread):
    pick, rows = np.random.default_rng(12), []
    for c in range(25):
        effect = 0.05 + spread * pick.normal()
        for k in range(int(pick.integers(20, 400))):
            arm = "va" if pick.random() < 0.5 else "ca"
            rows.append((f"{c}-{k}", arm, "web", None if c == 0 else str(c), int(pick.random() < 0.4 + effect * (arm == "va"))))
    rows.append(("single", "ca", "web", "one arm", 1))
    units = spark.createDataFrame(rows, UNITS).withColumns({"ver_converted": F.col("sub_converted"), "ft_converted": F.lit(1)})
    got = {(r.metric_name, r.utm_source): r for r in pooled.campaign_effects(units).collect()}
    assert len(got) == 78
    own, rate = defaultdict(lambda: ([], [])), np.mean([r[4] for r in rows])
    for _, arm, _, source, y in rows:
        own[source][arm == "va"].append(y)
    both = {s: (np.mean(t) - np.mean(c), rate * (1 - rate) * (1 / len(c) + 1 / len(t))) for s, (c, t) in own.items() if c and t}
    d, v = np.array(list(both.values())).T

    def fitted(t):
        w = 1 / (t + v)
        mean = (w * d).sum() / w.sum()
        return -(np.log(t + v) + w * (d - mean) ** 2).sum(), mean

    between = max([0.0, *np.geomspace(1e-9, 1, 200_000)], key=lambda t: fitted(t)[0])
    between = max(np.linspace(0.999 * between, 1.001 * between, 20_001), key=lambda t: fitted(t)[0])
    mean = fitted(between)[1]
    assert (between > 0) == bool(spread)
    for source, (effect, variance) in both.items():
        row = got["sub_conversion", source]
        assert row.own_effect == pytest.approx(effect)
        assert row.pooled_effect == pytest.approx((between * effect + variance * mean) / (between + variance), abs=1e-6)
        assert row.pooled_sd == pytest.approx((between * variance / (between + variance)) ** 0.5, abs=1e-5)
    alone = got["sub_conversion", "one arm"]
    assert (alone.own_effect, alone.pooled_effect, alone.pooled_sd) == (None, pytest.approx(mean, abs=1e-6), pytest.approx(between**0.5, abs=1e-5))
    assert got["ft_conversion", "1"].pooled_effect is None and got["ft_conversion", "1"].own_effect == 0


# --- campaign credit ----------------------------------------------------------------------


def chance(counts, without=None):
    """Probability of subscribing by repeated steps from the start."""
    totals, state, won = Counter(), {"START": 1.0}, 0.0
    for (a, _), n in counts.items():
        totals[a] += n
    for _ in range(3000):
        following = defaultdict(float)
        for (a, b), n in counts.items():
            if state.get(a) and b != without:
                if b == "SUBSCRIBED":
                    won += state[a] * n / totals[a]
                elif b != "LOST":
                    following[b] += state[a] * n / totals[a]
        state = following
    return won


def test_credit_equals_a_plain_chain(spark):
    pick = random.Random(13)
    exposures, milestones = [], []
    at = lambda: START + dt.timedelta(hours=pick.randrange(0, 240, 4))
    for k in range(80):
        exposures += [(f"b{k}", pick.choice(["a", "b", "B", None, "é"]), pick.choice([at(), at(), at(), None])) for _ in range(pick.randrange(1, 7))]
        if k % 3:
            milestones.append((f"b{k}", f"u{k // 2}" if k % 4 else None, at() if k % 5 == 0 else None))
    exposures += exposures[:20]
    users, when = defaultdict(set), {}
    for browser, user, subscribed in milestones:
        if user:
            users[browser].add(user)
        if subscribed:
            when[user or browser] = min(subscribed, when.get(user or browser, subscribed))
    paths = defaultdict(set)
    for browser, source, seen in exposures:
        for owner in users[browser] or {browser}:
            if source and seen and seen <= when.get(owner, seen):
                paths[owner].add((seen, source.encode(), source))
    counts, entities = Counter(), Counter()
    for owner, path in paths.items():
        states = ["START", *(s for _, _, s in sorted(path)), "SUBSCRIBED" if owner in when else "LOST"]
        counts.update((a, b) for a, b in zip(states, states[1:]))
        entities.update(set(states[1:-1]))
    subscribed = sum(n for (_, b), n in counts.items() if b == "SUBSCRIBED")
    whole = chance(counts)
    effects = {s: 1 - chance(counts, s) / whole for s in entities}
    got = credit.campaign_credit(
        spark.createDataFrame(exposures, "anonymous_id string, utm_source string, exposed_at timestamp_ntz"),
        spark.createDataFrame(milestones, "anonymous_id string, user_id string, subscription_started_at timestamp_ntz"),
    ).collect()
    assert {r.utm_source: r.entities for r in got} == entities
    for row in got:
        share = effects[row.utm_source] / sum(effects.values())
        assert row.removal_effect == pytest.approx(effects[row.utm_source], abs=1e-9)
        assert (row.credit_share, row.credited_subscriptions) == (pytest.approx(share), pytest.approx(share * subscribed))


def test_credit_without_subscriptions(spark):
    exposures = spark.createDataFrame([("b", "a", START)], "anonymous_id string, utm_source string, exposed_at timestamp_ntz")
    milestones = spark.createDataFrame([], "anonymous_id string, user_id string, subscription_started_at timestamp_ntz")
    assert [tuple(r) for r in credit.campaign_credit(exposures, milestones).collect()] == [("a", 1, None, None, None)]
    assert credit.campaign_credit(exposures.limit(0), milestones).count() == 0
