"""Which campaigns lead to subscriptions, by what would be lost without each."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.functions.columns import entity_key
from armscope.operators.identity import user_links
from armscope.plans.storage import stage

#: Where a path begins and ends; campaigns are names, so these are kept apart by ``kind``.
START, CAMPAIGN, SUBSCRIBED, LOST = range(4)
_CREDIT = "utm_source string, entities bigint, removal_effect double, credit_share double, credited_subscriptions double"


def touches(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """Every exposure with a campaign and a time, by owner and up to subscribing: ``owner, at, source, subscribed``.

    The owners of a browser are its users, or itself if it has none.
    """
    subscribed = milestones.groupBy(entity_key().alias("owner")).agg(F.min("subscription_started_at").alias("subscribed_at"))
    seen = exposures.where("utm_source IS NOT NULL AND exposed_at IS NOT NULL").select("anonymous_id", F.col("exposed_at").alias("at"), F.col("utm_source").alias("source")).distinct()
    owned = seen.join(user_links(milestones, distinct=True), "anonymous_id", "left").withColumn("owner", entity_key())
    known = owned.join(subscribed, "owner", "left").where(F.col("subscribed_at").isNull() | (F.col("at") <= F.col("subscribed_at")))
    return known.select("owner", "at", "source", F.col("subscribed_at").isNotNull().alias("subscribed"))


def steps(rows: DataFrame) -> DataFrame:
    """How often each state follows another: ``from_kind, from_source, to_kind, to_source, n``.

    Steps within a day are found day by day, and those between days from each day's first and last
    campaign. So an id with a large share of all exposures is spread over its days.
    """
    rows = rows.withColumn("day", F.to_date("at"))
    within = Window.partitionBy("owner", "day").orderBy("at", "source")
    pairs = rows.select(F.lag("source").over(within).alias("from_source"), F.col("source").alias("to_source")).where("from_source <> to_source")
    campaign = F.lit(CAMPAIGN)
    inner = pairs.select(campaign.alias("from_kind"), "from_source", campaign.alias("to_kind"), "to_source")

    ends = rows.groupBy("owner", "day", "subscribed").agg(F.min(F.struct("at", "source")).alias("first"), F.max(F.struct("at", "source")).alias("last"))
    days = Window.partitionBy("owner").orderBy("day")
    before, first, last = F.lag("last.source").over(days), F.col("first.source"), F.col("last.source")
    joined = ends.select(
        F.struct(F.when(before.isNull(), START).otherwise(CAMPAIGN).alias("from_kind"), before.alias("from_source"), campaign.alias("to_kind"), first.alias("to_source")).alias("into"),
        F.when(
            F.lead("day").over(days).isNull(),
            F.struct(campaign.alias("from_kind"), last.alias("from_source"), F.when(F.col("subscribed"), SUBSCRIBED).otherwise(LOST).alias("to_kind"), F.lit(None).cast("string").alias("to_source")),
        ).alias("out"),
    )
    outer = joined.select(F.inline(F.array_compact(F.array("into", "out")))).where("from_source IS NULL OR to_source IS NULL OR from_source <> to_source")
    return inner.union(outer).groupBy("from_kind", "from_source", "to_kind", "to_source").agg(F.count("*").alias("n"))


def removal_effects(counts: list[tuple[int, str | None, int, str | None, int]]) -> tuple[list[str], np.ndarray]:
    """Share of subscriptions that would be lost if every step into a campaign led nowhere.

    From the start, a path subscribes without ever meeting a campaign with the overall probability less
    that of meeting it and subscribing from there.
    """
    names = sorted({s for _, a, _, b, _ in counts for s in (a, b) if s is not None})
    number = {s: k for k, s in enumerate(names)}
    moves, wins = np.zeros((len(names) + 1, len(names) + 1)), np.zeros(len(names) + 1)
    totals = np.zeros(len(names) + 1)
    for from_kind, a, to_kind, b, n in counts:
        k = len(names) if from_kind == START else number[a]
        totals[k] += n
        if to_kind == CAMPAIGN:
            moves[k, number[b]] += n
        elif to_kind == SUBSCRIBED:
            wins[k] += n
    totals = np.maximum(totals, 1)
    visits = np.linalg.inv(np.eye(len(totals)) - moves / totals[:, None])
    chance = visits @ (wins / totals)
    met = visits[-1, :-1] / np.diag(visits)[:-1]
    return names, met * chance[:-1] / chance[-1] if chance[-1] else np.full(len(names), np.nan)


def campaign_credit(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """One row per campaign: ``entities`` that met it, its ``removal_effect``, ``credit_share`` and ``credited_subscriptions``.

    A browser's or user's campaigns in order of time form a path that ends in subscribing or not. The steps of all
    paths make a Markov chain, in which each campaign is taken out in turn. Only the number of steps between
    each two campaigns is gathered, and the chain is solved with a matrix of campaigns by campaigns.
    """
    rows = stage(touches(exposures, milestones))
    counts = [tuple(r) for r in steps(rows).collect()]
    names, effects = removal_effects(counts)
    met = {r["source"]: r["n"] for r in rows.select("source", "owner").distinct().groupBy("source").agg(F.count("*").alias("n")).collect()}
    subscribed = sum(n for _, _, kind, _, n in counts if kind == SUBSCRIBED)
    known = bool(len(effects)) and not np.isnan(effects).any()
    shares = effects / effects.sum() if known else effects
    result = [(s, met[s], *((float(e), float(x), float(x * subscribed)) if known else (None,) * 3)) for s, e, x in zip(names, effects, shares)]
    return exposures.sparkSession.createDataFrame(result, _CREDIT)
