"""Browsers linked through any chain of shared users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT
from armscope.plans.storage import stage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least id around that node."""
    both = edges.select(F.col("node").alias("u"), F.col("parent").alias("v")).union(edges.select("parent", "node"))
    # Stored, so that the join can split a node with many neighbours; so are the other joins' small sides.
    least = stage(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("parent")))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("node"), "parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lesser neighbours to the least of them."""
    least = stage(edges.groupBy("node").agg(F.min("parent").alias("least")))
    moved = edges.join(least, "node").where("parent > least").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    return least.select("node", F.col("least").alias("parent")).union(moved).distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether each node has one parent that has none itself."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                F.struct(F.col("parent").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")),
            )
        )
    )
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def least_reachable(edges: DataFrame) -> DataFrame:
    """``node, parent`` for every linked id but the least of its component, which is ``parent``.

    ``edges`` has ``node`` and a lesser ``parent``. Alternating large and small stars shorten chains
    geometrically and never add edges; each step is stored, so that a lost executor costs one step.
    """
    edges = stage(edges)
    while not _finished(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def identity_clusters(exposures: DataFrame, milestones: DataFrame, arms: Sequence[str] = DEFAULT.clean_arms) -> DataFrame:
    """One row per browser: ``anonymous_id, cluster_id, n_browsers, n_users, n_arms``.

    Browsers are linked if milestone rows give them the same user. ``cluster_id`` is the least browser id
    that any chain of links reaches; the counts are those of the whole cluster, ``n_arms`` among ``arms``.
    """
    flags = [f"saw_{i}" for i in range(len(arms))]
    seen = [F.max((F.col("treatment").eqNullSafe(arm)).cast("int")).alias(flag) for arm, flag in zip(arms, flags)]
    exposed = exposures.groupBy("anonymous_id").agg(*seen)
    signed = milestones.select("anonymous_id", *[F.lit(0).alias(flag) for flag in flags])
    browsers = exposed.union(signed).groupBy("anonymous_id").agg(*[F.max(flag).alias(flag) for flag in flags])

    pairs = milestones.where(F.col("user_id").isNotNull()).select("user_id", "anonymous_id").distinct()
    heads = stage(pairs.groupBy("user_id").agg(F.min("anonymous_id").alias("head")))
    links = pairs.join(heads, "user_id").where("anonymous_id > head").select(F.col("anonymous_id").alias("node"), F.col("head").alias("parent"))
    found = least_reachable(links.distinct())

    users = heads.groupBy(F.col("head").alias("anonymous_id")).agg(F.count("*").alias("users"))
    labelled = stage(
        browsers.join(users, "anonymous_id", "left")
        .join(found, F.col("anonymous_id") == F.col("node"), "left")
        .select("anonymous_id", F.coalesce("parent", "anonymous_id").alias("cluster_id"), "users", *flags)
    )
    totals = stage(
        labelled.groupBy("cluster_id").agg(
            F.count("*").alias("n_browsers"),
            F.coalesce(F.sum("users"), F.lit(0)).alias("n_users"),
            sum((F.max(flag) for flag in flags), F.lit(0)).cast("bigint").alias("n_arms"),
        )
    )
    return labelled.select("anonymous_id", "cluster_id").join(totals, "cluster_id").select(
        "anonymous_id", "cluster_id", "n_browsers", "n_users", "n_arms"
    )
