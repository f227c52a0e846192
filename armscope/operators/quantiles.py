"""Quantiles of lifetime value compared between the arms, with bootstrap intervals."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.plans.storage import stage

QUANTILES = (0.5, 0.95)
#: Times that each arm's users are redrawn; the chance of falling below a bound is then known to about 0.25 points.
REDRAWS = 4000
#: Standard errors around a quantile within which single values are kept; a redrawn quantile never gets farther in practice.
REACH = 6
_SCHEMA = (
    "quantile double, num_customers_ctrl bigint, num_customers_test bigint, ltv_ctrl double, ltv_test double, "
    "raw_delta double, ci_lower double, ci_upper double"
)


def redrawn_quantiles(patterns: list[tuple], quantile: float, redraws: int = REDRAWS) -> np.ndarray:
    """The quantile of each redrawn arm, linearly interpolated between rows.

    A pattern is ``(users, rows below, rows above, ((value, rows), ...))``: users with the same rows are
    alike, so how often each pattern is drawn says all. The same patterns always give the same draws.
    """
    patterns = sorted(patterns)
    users, below, above = (np.array([p[k] for p in patterns], np.int64) for k in range(3))
    near = sorted((value, k, rows) for k, p in enumerate(patterns) for value, rows in p[3])
    values, owner, rows = np.array([x[0] for x in near]), np.array([x[1] for x in near]), np.array([x[2] for x in near])
    size = below + above + np.bincount(owner, rows, len(patterns)).astype(np.int64)
    draw = np.random.default_rng(zlib.crc32(repr(patterns).encode()))
    found, step = [], max(1, 4_000_000 // len(near))
    for done in range(0, redraws, step):
        drawn = draw.multinomial(users.sum(), users / users.sum(), size=min(step, redraws - done))
        up_to = (drawn @ below)[:, None] + np.cumsum(drawn[:, owner] * rows, axis=1)
        place = (drawn @ size - 1) * quantile
        low, high = (values[np.minimum((up_to <= p[:, None]).sum(axis=1), len(values) - 1)] for p in (np.floor(place), np.ceil(place)))
        found.append(low + (high - low) * (place - np.floor(place)))
    return np.concatenate(found)


def ltv_quantile_difference(users: DataFrame, quantiles: Sequence[float] = QUANTILES, experiment: Experiment = DEFAULT) -> DataFrame:
    """One row per quantile: its exact value in both arms, their difference and a 95% bootstrap interval.

    ``users`` is the user table; rows without ``ltv`` don't count, and a user is drawn with all of its rows.
    Only users near a quantile reach Spark's driver one by one, a number that grows with the square root
    of all users; those farther off are counted.
    """
    known = users.where(F.col("ltv").isNotNull() & F.col("treatment").isin(*experiment.arms))
    rows = stage(known.groupBy("treatment", "user_id", "ltv").agg(F.count("*").alias("times")))
    people = rows.groupBy("treatment", "user_id").agg(F.sum("times").alias("rows"), F.collect_list(F.struct("ltv", "times")).alias("held"))
    sums = people.groupBy("treatment").agg(F.count("*").alias("users"), F.sum("rows").alias("rows"), F.sum(F.col("rows") ** 2).alias("squares"))
    sizes = {r.treatment: r for r in sums.collect()}

    exact, redrawn = {}, {}
    for arm, size in sizes.items():
        reach = (REACH * sqrt(size.squares) + 2) / size.rows
        own = rows.where(F.col("treatment") == arm)
        points = [p for q in quantiles for p in (max(0.0, q - reach), q, min(1.0, q + reach))]
        found = own.agg(F.percentile("ltv", points, F.col("times"))).first()[0]
        for k, q in enumerate(quantiles):
            low, exact[arm, q], high = found[3 * k : 3 * k + 3]
            count = lambda far: F.aggregate(F.filter("held", far), F.lit(0).cast("bigint"), lambda n, x: n + x["times"])
            near = F.array_sort(F.filter("held", lambda x: x["ltv"].between(low, high)))
            alike = people.where(F.col("treatment") == arm).groupBy(count(lambda x: x["ltv"] < low).alias("below"), count(lambda x: x["ltv"] > high).alias("above"), near.alias("near"))
            patterns = [(r.users, r.below, r.above, tuple(map(tuple, r.near))) for r in alike.agg(F.count("*").alias("users")).collect()]
            redrawn[arm, q] = redrawn_quantiles(patterns, q)

    control, test = experiment.arms
    table = []
    for q in quantiles:
        delta = lower = upper = None
        if control in sizes and test in sizes:
            delta = exact[test, q] - exact[control, q]
            # Both bounds are redrawn values and mirror each other, so swapped arms only turn the signs.
            shifts = redrawn[test, q] - redrawn[control, q]
            tail = (1 - experiment.confidence) / 2
            lower, upper = (float(sign * np.quantile(sign * shifts, tail, method="inverted_cdf")) for sign in (1, -1))
        counts = [sizes[arm].users if arm in sizes else 0 for arm in (control, test)]
        table.append((q, *counts, exact.get((control, q)), exact.get((test, q)), delta, lower, upper))
    return users.sparkSession.createDataFrame(table, _SCHEMA)
