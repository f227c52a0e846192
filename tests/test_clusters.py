"""Clusters of linked browsers against a plain search over the same links."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from armscope import jobs
from armscope.operators.clusters import identity_clusters
from armscope.sources import schemas
from armscope.sources.readers import read_exposures, read_milestones


def _plain_clusters(exposures, milestones) -> set[tuple]:
    arms, browsers_of, users_of = defaultdict(set), defaultdict(set), defaultdict(set)
    for e in exposures:
        arms[e.anonymous_id] |= {e.treatment} & {"ca", "va"}
    for m in milestones:
        arms[m.anonymous_id] |= set()
        if m.user_id is not None:
            browsers_of[m.user_id].add(m.anonymous_id)
            users_of[m.anonymous_id].add(m.user_id)
    found, seen = set(), set()
    for start in arms:
        if start in seen:
            continue
        cluster, queue = {start}, [start]
        while queue:
            near = {b for u in users_of[queue.pop()] for b in browsers_of[u]} - cluster
            cluster |= near
            queue += near
        seen |= cluster
        users = {u for b in cluster for u in users_of[b]}
        seen_arms = {a for b in cluster for a in arms[b]}
        found |= {(b, min(cluster), len(cluster), len(users), len(seen_arms)) for b in cluster}
    return found


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_clusters_of_the_samples(spark, data_root, sample):
    folder = f"{data_root}/{sample}"
    rows = jobs.identity_clusters(spark, folder).collect()
    exposures = read_exposures(spark, f"{folder}/exposures.parquet").collect()
    expected = _plain_clusters(exposures, read_milestones(spark, f"{folder}/milestones.parquet").collect())
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_long_chains_and_a_user_on_many_browsers(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    chain = [(f"b{ids[i + d]:03}", f"u{i}") for i in range(200) for d in (0, 1)]
    star = [(f"b{i:03}", "shared") for i in ids[201:]]
    milestones = spark.createDataFrame([(b, u, None, None, None, None) for b, u in [*chain, *star, ("alone", None)]], schemas.MILESTONES)
    exposures = spark.createDataFrame(
        [(f"b{ids[0]:03}", "ca", None, None, None), (f"b{ids[200]:03}", "va", None, None, None), ("u1", "vb", None, None, None)],
        schemas.EXPOSURES,
    )
    rows = identity_clusters(exposures, milestones).collect()
    assert {tuple(r) for r in rows} == _plain_clusters(exposures.collect(), milestones.collect())
    assert {r.n_browsers for r in rows} == {201, 99, 1}


def test_no_rows(spark):
    assert identity_clusters(spark.createDataFrame([], schemas.EXPOSURES), spark.createDataFrame([], schemas.MILESTONES)).collect() == []
