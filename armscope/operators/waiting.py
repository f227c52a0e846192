"""How long units take to subscribe: Kaplan-Meier curves and the log-rank test between the arms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.functions.columns import entity_key
from armscope.functions.distributions import normal_two_sided_p

_HOUR = 3600 * 1_000_000
_DAY = 24 * _HOUR


def _microseconds(span: Column) -> Column:
    """Length of an interval; the difference of two wall-clock times doesn't depend on a time zone."""
    days, hours, minutes, seconds = (F.extract(F.lit(part), span) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return ((days * 24 + hours) * 60 + minutes).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def waiting_times(entities: DataFrame, milestones: DataFrame, started: dt.datetime, now: dt.datetime, experiment: Experiment = DEFAULT) -> DataFrame:
    """``treatment, waited, subscribed`` of every unit first exposed from ``started`` to before ``now``.

    ``waited`` is in microseconds from first exposure to the earliest subscription, or to ``now`` for
    units that had not subscribed before it. Units that subscribed before their first exposure are left out.
    """
    when = milestones.groupBy(entity_key().alias("entity_id")).agg(F.min("subscription_started_at").alias("subscribed_at"))
    first, end = F.col("first_exposed_at"), F.lit(now).cast("timestamp_ntz")
    exposed = entities.where(F.col("treatment").isin(*experiment.arms) & (first >= F.lit(started).cast("timestamp_ntz")) & (first < end))
    units = exposed.join(when, "entity_id", "left").where(F.col("subscribed_at").isNull() | (F.col("subscribed_at") >= first))
    subscribed = F.coalesce(F.col("subscribed_at") < end, F.lit(False))
    until = F.when(subscribed, F.col("subscribed_at")).otherwise(end)
    return units.select("treatment", _microseconds(until - first).alias("waited"), subscribed.alias("subscribed"))


def waiting_curves(times: DataFrame, days: int, experiment: Experiment = DEFAULT) -> DataFrame:
    """One row per arm and day from 0 to ``days``: ``treatment, day, at_risk, subscribed, share_waiting, logrank_p``.

    ``share_waiting`` is the Kaplan-Meier estimate of the share that has not subscribed by the day;
    at equal times, subscribing comes before the end of observation. ``logrank_p`` tests whether the
    arms differ and is the same in every row.

    The number still observed at each moment is a running sum. It is taken within each hour of waiting
    and completed by the totals of the later hours, so no task sorts more than one hour's units.
    """
    arms = range(2)
    of_arm = [F.col("treatment") == arm for arm in experiment.arms]
    # One row for each distinct time, so that ties count together.
    leaving = times.groupBy("waited").agg(
        *[F.count_if(of_arm[a]).alias(f"left_{a}") for a in arms], *[F.count_if(of_arm[a] & F.col("subscribed")).alias(f"events_{a}") for a in arms]
    ).withColumn("hour", F.floor(F.col("waited") / _HOUR))
    hours = leaving.groupBy("hour").agg(*[F.sum(f"left_{a}").alias(f"left_{a}") for a in arms])
    after = Window.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    later = hours.select("hour", *[F.coalesce(F.sum(f"left_{a}").over(after), F.lit(0)).alias(f"later_{a}") for a in arms])
    still = Window.partitionBy("hour").orderBy(F.desc("waited")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moments = leaving.withColumns({f"here_{a}": F.sum(f"left_{a}").over(still) for a in arms}).where("events_0 + events_1 > 0").join(later, "hour")
    n = [(F.col(f"here_{a}") + F.col(f"later_{a}")).cast("double") for a in arms]
    moments = moments.select("waited", "events_0", "events_1", *[n[a].alias(f"n_{a}") for a in arms])

    events, size = F.col("events_0") + F.col("events_1"), F.col("n_0") + F.col("n_1")
    spread = F.when(size > 1, F.col("n_0") * F.col("n_1") * events * (size - events) / (size * size * (size - 1)))
    # A day includes its last moment.
    daily = moments.groupBy(F.ceil(F.col("waited") / _DAY).cast("int").alias("by_day")).agg(
        *[F.sum(f"events_{a}").alias(f"events_{a}") for a in arms],
        *[F.sum(F.when(F.col(f"events_{a}") < F.col(f"n_{a}"), F.log1p(-F.col(f"events_{a}") / F.col(f"n_{a}")))).alias(f"log_{a}") for a in arms],
        *[F.max((F.col(f"events_{a}") > 0) & (F.col(f"events_{a}") == F.col(f"n_{a}"))).alias(f"none_{a}") for a in arms],
        F.sum(F.col("events_1") - F.col("n_1") * events / size).alias("surplus"),
        F.sum(spread).alias("spread"),
    )
    risk = hours.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("by_day")).agg(*[F.sum(f"left_{a}").alias(f"left_{a}") for a in arms])

    # From here on there is one row a day.
    grid = times.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("by_day"))
    every_day = grid.join(daily, "by_day", "full").join(risk, "by_day", "full").coalesce(1)
    upto = Window.orderBy("by_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.orderBy("by_day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    test = F.when(F.sum("spread").over(whole) > 0, normal_two_sided_p(F.sum("surplus").over(whole) / F.sqrt(F.sum("spread").over(whole))))
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    columns = {"logrank_p": test}
    for a in arms:
        share = F.when(F.max(F.coalesce(f"none_{a}", F.lit(False))).over(upto), 0.0).otherwise(F.exp(total(f"log_{a}", upto)))
        columns |= {
            f"risk_{a}": total(f"left_{a}", onward),
            f"total_{a}": total(f"events_{a}", upto),
            f"share_{a}": F.when(total(f"left_{a}", whole) > 0, share),
        }
    rows = every_day.withColumns(columns).where(F.col("by_day") <= days)
    curves = [
        F.struct(
            F.lit(experiment.arms[a]).alias("treatment"),
            F.col("by_day").alias("day"),
            F.col(f"risk_{a}").alias("at_risk"),
            F.col(f"total_{a}").alias("subscribed"),
            F.col(f"share_{a}").alias("share_waiting"),
            "logrank_p",
        )
        for a in arms
    ]
    return rows.select(F.inline(F.array(*curves)))
