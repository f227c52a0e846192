"""Effects per campaign, with noisy ones drawn towards the typical effect."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.operators.metrics import Metric
from armscope.operators.scorecard import CONVERSION_METRICS
from armscope.plans.storage import stage

#: Variances between campaigns that are tried in one pass over them.
TRIED = 60
#: Each pass narrows the range to about a thirtieth.
PASSES = 6
#: A smaller variance between campaigns is none.
LEAST_VARIANCE = 1e-9


def own_effects(units: DataFrame, metrics: Sequence[Metric], campaign: str, experiment: Experiment = DEFAULT) -> DataFrame:
    """Per metric and campaign: sizes, ``rate`` (the metric's mean over all units), ``own_effect`` and its ``variance``."""
    arms = units.where(F.col("treatment").isin(*experiment.arms))
    values = F.array(*[F.struct(F.lit(m.name).alias("metric_name"), m.value_column().cast("double").alias("value")) for m in metrics])
    test = F.col("treatment") == experiment.test
    counts = arms.select(campaign, "treatment", F.inline(values)).groupBy("metric_name", campaign).agg(
        F.count_if(~test).alias("num_customers_ctrl"),
        F.count_if(test).alias("num_customers_test"),
        F.sum(F.when(~test, F.col("value"))).alias("sum_ctrl"),
        F.sum(F.when(test, F.col("value"))).alias("sum_test"),
        F.sum("value").alias("total"),
    )
    counts = stage(counts)
    n_ctrl, n_test = (F.when(F.col(c) > 0, F.col(c).cast("double")) for c in ("num_customers_ctrl", "num_customers_test"))
    # One row a metric.
    rates = counts.groupBy("metric_name").agg((F.sum("total") / F.sum(F.col("num_customers_ctrl") + F.col("num_customers_test"))).alias("rate"))
    return counts.join(F.broadcast(rates), "metric_name").select(
        "metric_name",
        campaign,
        "num_customers_ctrl",
        "num_customers_test",
        "rate",
        (F.col("sum_test") / n_test - F.col("sum_ctrl") / n_ctrl).alias("own_effect"),
        (F.col("rate") * (1 - F.col("rate")) * (1 / n_ctrl + 1 / n_test)).alias("variance"),
    )


def typical_effects(effects: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and variance between campaigns of each metric's effects, by maximum likelihood.

    Each effect counts as a normal draw around the mean with both variances. For a given variance the
    best mean is a weighted average, so only the variance is searched: each pass adds up the likelihood of
    :data:`TRIED` variances over all campaigns, and the next looks more closely around the best of them.
    """
    known = effects.where("own_effect IS NOT NULL AND variance > 0").select("metric_name", F.col("own_effect").alias("d"), F.col("variance").alias("v"))
    widest = {r[0]: r[1] for r in known.groupBy("metric_name").agg(F.max(F.col("d") * F.col("d") + F.col("v"))).collect()}
    ranges, best = {name: (LEAST_VARIANCE / 10, 4 * top) for name, top in widest.items()}, {}
    for _ in range(PASSES if ranges else 0):
        grids = {name: [0.0, *np.geomspace(low, high, TRIED)] for name, (low, high) in ranges.items()}
        grid = F.coalesce(*[F.when(F.col("metric_name") == name, F.array(*map(F.lit, map(float, tried)))) for name, tried in grids.items()])
        weight = 1 / (F.col("t") + F.col("v"))
        rows = (
            known.select("metric_name", "d", "v", F.posexplode(grid).alias("place", "t"))
            .groupBy("metric_name", "place")
            .agg(F.sum(weight).alias("w"), F.sum(weight * F.col("d")).alias("wd"), F.sum(weight * F.col("d") ** 2).alias("wdd"), F.sum(F.log(weight)).alias("log"))
            .collect()
        )
        for name, tried in grids.items():
            own = {r["place"]: r for r in rows if r["metric_name"] == name}
            scores = [own[k]["log"] - own[k]["wdd"] + own[k]["wd"] ** 2 / own[k]["w"] for k in range(len(tried))]
            k = int(np.argmax(scores))
            best[name] = (own[k]["wd"] / own[k]["w"], float(tried[k]))
            if k:
                ranges[name] = (tried[max(k - 1, 1)], tried[min(k + 1, TRIED)])
    at_none = {r["metric_name"]: r["mean"] for r in known.groupBy("metric_name").agg((F.sum(F.col("d") / F.col("v")) / F.sum(1 / F.col("v"))).alias("mean")).collect()}
    return {name: (mean, t) if t >= LEAST_VARIANCE else (at_none[name], 0.0) for name, (mean, t) in best.items()}


def campaign_effects(units: DataFrame, metrics: Sequence[Metric] = CONVERSION_METRICS, campaign: str = "utm_source", experiment: Experiment = DEFAULT) -> DataFrame:
    """One row per metric and campaign: its sizes, ``own_effect``, and ``pooled_effect`` with its ``pooled_sd``.

    A campaign's effect is averaged with the typical one, each weighted by how surely it is known, so
    small campaigns borrow from the others. One that lacks an arm has the typical effect and the spread between campaigns.
    """
    effects = stage(own_effects(units, metrics, campaign, experiment))
    found = typical_effects(effects)
    number = lambda k: F.coalesce(*[F.when(F.col("metric_name") == name, F.lit(float(pair[k]))) for name, pair in found.items()], F.lit(None).cast("double"))
    rows = effects.withColumns({"mean": number(0), "between": number(1)})
    own, v, mean, between = (F.col(c) for c in ("own_effect", "variance", "mean", "between"))
    total = F.when(v > 0, between + v)
    return rows.select(
        "metric_name",
        campaign,
        "num_customers_ctrl",
        "num_customers_test",
        "own_effect",
        F.when(own.isNull(), mean).otherwise((between * own + v * mean) / total).alias("pooled_effect"),
        F.sqrt(F.when(own.isNull(), between).otherwise(between * v / total)).alias("pooled_sd"),
    )
