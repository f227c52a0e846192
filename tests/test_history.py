"""Property history and value at equal age against plain Python, in any batch order and with replays."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from armscope import jobs
from armscope.analysis import Analysis
from armscope.sources.readers import read_property_snapshots
from armscope.streaming.jobs import PropertyHistory


def _order(row):
    return [(v is not None, v if isinstance(v, (bool, int, float)) else (v or "").encode()) for v in row]


def _plain_history(snapshots) -> set[tuple]:
    greatest = defaultdict(dict)
    for user, at, *values in snapshots:
        if at is not None:
            known = greatest[user].get(at)
            greatest[user][at] = values if known is None else max(known, values, key=_order)
    found = set()
    for user, by_time in greatest.items():
        runs = []
        for at in sorted(by_time):
            if not runs or runs[-1][1] != by_time[at]:
                runs.append((at, by_time[at]))
        ends = [at for at, _ in runs[1:]] + [None]
        found |= {(user, at, end, *values) for (at, values), end in zip(runs, ends)}
    return found


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_matches_plain_python_and_resumes(spark, data_root, scratch, sample):
    folder = f"{data_root}/{sample}"
    expected = _plain_history(read_property_snapshots(spark, f"{folder}/property_snapshots.parquet").collect())
    rows = jobs.property_history(spark, folder, scratch).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    again = jobs.property_history(spark, folder, scratch).collect()
    assert {tuple(r) for r in again} == expected and len(again) == len(rows)


def test_batches_in_any_order_and_replayed_give_one_history(spark, data_root, scratch):
    snapshots = read_property_snapshots(spark, f"{data_root}/sf0.001/property_snapshots.parquet")
    parts = snapshots.randomSplit([0.5, 0.3, 0.2], seed=3)
    state = PropertyHistory(spark, scratch)
    for version, part in enumerate([parts[2], parts[0], parts[2], parts[1]]):
        state.merge(part, version)
    state.merge(parts[1], 3)
    rows = [tuple(r) for r in state.read_periods().collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _plain_history(snapshots.collect())
    undated = state.undated.read(snapshots.schema).collect()
    assert sorted(map(str, undated)) == sorted(map(str, snapshots.where("snapshot_at IS NULL").distinct().collect()))
    current = state.current.read(state.read_periods().schema).count()
    assert current == len({r[0] for r in rows})


def test_a_batch_stores_only_its_users(spark, data_root, scratch):
    snapshots = read_property_snapshots(spark, f"{data_root}/sf0.001/property_snapshots.parquet")
    state = PropertyHistory(spark, scratch)
    state.merge(snapshots, 0)
    user = snapshots.where("snapshot_at IS NOT NULL").first().user_id
    state.merge(snapshots.where(f"user_id = '{user}'"), 1)
    for table in (state.snapshots, state.periods, state.current):
        assert {r.user_id for r in table.changes.read(1).collect()} == {user}
        assert table.whole.versions() == []
    assert {tuple(r) for r in state.read_periods().collect()} == _plain_history(snapshots.collect())


def test_value_at_equal_age(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = defaultdict(list)
    for r in _plain_history(read_property_snapshots(spark, f"{folder}/property_snapshots.parquet").collect()):
        history[r[0]].append(r)
    entities = Analysis.from_folder(spark, folder).entities.collect()
    until = dt.datetime(2026, 7, 13)
    rows = {r.age_days: r for r in jobs.ltv_at_equal_age(spark, folder).collect()}
    assert sorted(rows) == [30, 60, 90, 120]
    for age, row in rows.items():
        values = {"ca": [], "va": []}
        for e in entities:
            if e.treatment in values and e.first_exposed_at and e.first_exposed_at + dt.timedelta(days=age) <= until:
                moment = e.first_exposed_at + dt.timedelta(days=age)
                held = [p[3] for p in history[e.user_id] if p[1] <= moment and (p[2] is None or moment < p[2])]
                values[e.treatment].append((held[0] if held else None) or 0.0)
        assert (row.num_customers_ctrl, row.num_customers_test) == (len(values["ca"]), len(values["va"]))
        means = [sum(v) / len(v) for v in values.values()]
        assert [row.avg_metric_value_ctrl, row.avg_metric_value_test] == pytest.approx(means)
        assert row.raw_delta == pytest.approx(means[1] - means[0])
        assert row.ci_lower < row.raw_delta < row.ci_upper and 0 < row.p_value <= 1


def test_every_age_has_a_row_without_entities(spark, data_root):
    rows = jobs.ltv_at_equal_age(spark, f"{data_root}/sf0.001", dt.datetime(1960, 1, 1)).collect()
    assert [(r.num_customers_ctrl, r.avg_metric_value_ctrl, r.p_value) for r in rows] == [(0, None, None)] * 4
