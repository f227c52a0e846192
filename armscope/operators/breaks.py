"""When the split between the arms, as browsers join the experiment, changed."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment

_RESULT = "period_start timestamp_ntz, period_end timestamp_ntz, browsers_ctrl bigint, browsers_test bigint, share_test double, browsers_per_hour double"


def joining_hours(exposures: DataFrame, started: dt.datetime, ended: dt.datetime, experiment: Experiment = DEFAULT) -> DataFrame:
    """Browsers by the hour and arm of their earliest exposure in the experiment: ``hour, ctrl, test``.

    ``hour`` counts from ``started``. A browser shown both arms at the same first moment counts as control.
    """
    at, arm = F.col("exposed_at"), F.col("treatment")
    timed = exposures.where(arm.isin(*experiment.arms) & (at >= F.lit(started).cast("timestamp_ntz")) & (at < F.lit(ended).cast("timestamp_ntz")))
    first = timed.groupBy("anonymous_id").agg(F.min(F.struct("exposed_at", (arm == experiment.test).alias("test"))).alias("first"))
    since = F.col("first.exposed_at") - F.lit(started).cast("timestamp_ntz")
    hour = (F.extract(F.lit("DAY"), since) * 24 + F.extract(F.lit("HOUR"), since)).cast("int")
    return first.groupBy(hour.alias("hour")).agg(F.count_if(~F.col("first.test")).alias("ctrl"), F.count_if("first.test").alias("test"))


def best_periods(ctrl: np.ndarray, test: np.ndarray, penalty: float) -> list[int]:
    """Where to cut the hours so that each period has a steady share; returns the starts of the periods.

    Minimises the deviance of the periods plus ``penalty`` for each cut, by dynamic programming from
    the last hour back. Of equally good solutions that with the fewest cuts counts, then that with the earliest cuts.
    """
    hours = len(ctrl)
    c, t = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (ctrl, test))

    def entropy(n: np.ndarray, of: np.ndarray) -> np.ndarray:
        return n * np.log(np.divide(n, of, out=np.ones_like(n), where=n > 0))

    cost, cuts, following = np.zeros(hours + 1), np.zeros(hours + 1, int), np.full(hours + 1, hours)
    for start in range(hours - 1, -1, -1):
        stops = np.arange(start + 1, hours + 1)
        own_c, own_t = c[stops] - c[start], t[stops] - t[start]
        deviance = -2 * (entropy(own_c, own_c + own_t) + entropy(own_t, own_c + own_t))
        more = stops < hours
        total, count = deviance + cost[stops] + penalty * more, cuts[stops] + more
        # Sums of the same terms in another order may differ in their last digits.
        good = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, total.min()))
        best = good[np.argmin(count[good])]
        cost[start], cuts[start], following[start] = total[best], count[best], stops[best]
    starts = [0]
    while following[starts[-1]] < hours:
        starts.append(int(following[starts[-1]]))
    return starts


def assignment_breaks(
    exposures: DataFrame, started: dt.datetime, ended: dt.datetime, penalty: float = 20.0, experiment: Experiment = DEFAULT
) -> DataFrame:
    """Periods with a steady split of new browsers; each start but the first is a moment at which it changed.

    One row per period: ``period_start, period_end`` (exclusive), ``browsers_ctrl, browsers_test,
    share_test`` and ``browsers_per_hour``. A larger ``penalty`` needs stronger evidence for a change.
    Only the two counts of every hour of the experiment are gathered.
    """
    hours = int((ended - started) / dt.timedelta(hours=1))
    counts = np.zeros((2, hours), np.int64)
    for row in joining_hours(exposures, started, ended, experiment).collect():
        counts[:, row["hour"]] = row["ctrl"], row["test"]
    starts = best_periods(*counts, penalty)
    rows = []
    for a, b in zip(starts, [*starts[1:], hours]):
        c, t = map(int, counts[:, a:b].sum(1))
        rows.append((started + dt.timedelta(hours=a), started + dt.timedelta(hours=b), c, t, t / (c + t) if c + t else None, (c + t) / (b - a)))
    return exposures.sparkSession.createDataFrame(rows, _RESULT)
