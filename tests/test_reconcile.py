"""The comparison of both property exports against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from armscope import jobs
from armscope.operators.reconcile import PROPERTIES, reconcile_properties
from armscope.plans.storage import newest
from armscope.sources.readers import parse_user_properties, read_property_snapshots, read_user_properties_raw


def _order(row):
    return [(v is not None, v if isinstance(v, (bool, int, float)) else (v or "").encode()) for v in row]


def _plain(properties, snapshots):
    """Counts per property, the pairs of user and property that differ, and the users on one side only."""
    listed, latest = defaultdict(list), {}
    for user, *values in properties:
        listed[user].append(values)
    for user, at, *values in snapshots:
        if at is not None:
            known = latest.get(user)
            if known is None or (at, _order(values)) > (known[0], _order(known[1])):
                latest[user] = (at, values)
    shared = listed.keys() & latest.keys()
    alone = (len(listed.keys() - shared), len(latest.keys() - shared))
    rows, differing = [], set()
    for k, name in enumerate(PROPERTIES):
        counts = [0, 0, 0, 0]
        for user in shared:
            mine, current = [values[k] for values in listed[user]], latest[user][1][k]
            if current in mine:
                kind = 0
            elif all(v is None for v in mine):
                kind = 1
            else:
                kind = 2 if current is None else 3
            counts[kind] += 1
            if kind:
                differing.add((user, name))
        rows.append((name, len(shared), *counts, *alone))
    return rows, differing, listed.keys() ^ latest.keys()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_counts_and_stored_tables(spark, data_root, scratch, sample):
    folder = f"{data_root}/{sample}"
    properties = parse_user_properties(read_user_properties_raw(spark, f"{folder}/user_properties.parquet"))
    snapshots = read_property_snapshots(spark, f"{folder}/property_snapshots.parquet")
    expected, differing, alone = _plain(properties.collect(), snapshots.collect())
    result = jobs.reconcile_properties(spark, folder, scratch)
    assert result.columns == ["property", "n_users", "n_equal", "n_only_snapshots", "n_only_properties", "n_different", "users_only_properties", "users_only_snapshots"]
    assert sorted(map(tuple, result.collect())) == sorted(expected)
    stored = newest(spark, f"{scratch}/differences").collect()
    assert {(r.user_id, r.property) for r in stored} == differing and len(set(stored)) == len(stored)
    assert all(r.in_properties != r.in_snapshots for r in stored)
    missing = newest(spark, f"{scratch}/missing_users").collect()
    assert len(missing) == len(alone) and {r.user_id for r in missing} == alone


def test_empty_exports_give_every_property(spark, data_root):
    folder = f"{data_root}/sf0.001"
    properties = parse_user_properties(read_user_properties_raw(spark, f"{folder}/user_properties.parquet")).limit(0)
    found = reconcile_properties(properties, read_property_snapshots(spark, f"{folder}/property_snapshots.parquet").limit(0))
    assert sorted(map(tuple, found.summary.collect())) == sorted((name, *[0] * 7) for name in PROPERTIES)
    assert found.differences.isEmpty() and found.missing_users.isEmpty()
