"""Dated history of user properties, and lifetime value compared at equal age."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.operators.inference import with_tests
from armscope.operators.metrics import CONTINUOUS


def settle_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per user and time: of differing rows, the greatest in column order (NULL lowest).

    The result depends only on the set of rows, so batches merge in any order and repeats change nothing.
    """
    values = [c for c in snapshots.columns if c not in ("user_id", "snapshot_at")]
    greatest = snapshots.groupBy("user_id", "snapshot_at").agg(F.max(F.struct(*values)).alias("row"))
    return greatest.select("user_id", "snapshot_at", "row.*").select(snapshots.columns)


def periods(settled: DataFrame) -> DataFrame:
    """One row per user and unbroken run of equal snapshots: ``user_id, valid_from, valid_to``, then the properties.

    ``valid_to`` is the start of the user's next run, NULL for the current one. Rows without a time are left out.
    """
    values = [c for c in settled.columns if c not in ("user_id", "snapshot_at")]
    in_time = Window.partitionBy("user_id").orderBy("snapshot_at")
    now = F.struct(F.lit(True), *values)
    changed = ~now.eqNullSafe(F.lag(now).over(in_time))
    starts = settled.where(F.col("snapshot_at").isNotNull()).withColumn("changed", changed).where("changed")
    return starts.select(
        "user_id", F.col("snapshot_at").alias("valid_from"), F.lead("snapshot_at").over(in_time).alias("valid_to"), *values
    )


def value_at(moments: DataFrame, history: DataFrame) -> DataFrame:
    """``moments`` with the lifetime value (``ltv``) of each ``user_id`` as it stood at ``moment``; 0 if unknown.

    Joined on ``entity_id``, which is the ``user_id`` where there is one, so anonymous entities don't share one NULL key.
    """
    found = moments.alias("m").join(
        history.select("user_id", "valid_from", "valid_to", "ltv").alias("h"),
        F.col("m.user_id").isNotNull()
        & (F.col("m.entity_id") == F.col("h.user_id"))
        & (F.col("h.valid_from") <= F.col("moment"))
        & (F.col("h.valid_to").isNull() | (F.col("moment") < F.col("h.valid_to"))),
        "left",
    )
    return found.select("m.*", F.coalesce("h.ltv", F.lit(0.0)).alias("ltv"))


def ltv_at_equal_age(
    entities: DataFrame,
    history: DataFrame,
    observed_until: dt.datetime,
    ages: Sequence[int] = (30, 60, 90, 120),
    experiment: Experiment = DEFAULT,
) -> DataFrame:
    """Lifetime value per arm as it stood ``ages`` days after first exposure, tested as a mean.

    An entity counts at an age only if that moment is not after ``observed_until``. Without a user, a
    period that holds the moment or a value in it, its value is 0. One row per age, also without entities.
    """
    arms = entities.where(F.col("treatment").isin(experiment.control, experiment.test))
    moments = arms.select(
        "entity_id", "user_id", "treatment", "first_exposed_at", F.explode(F.array(*map(F.lit, ages))).alias("age_days")
    ).withColumn("moment", F.col("first_exposed_at") + F.make_dt_interval("age_days"))
    valued = value_at(moments.where(F.col("moment") <= F.lit(observed_until).cast("timestamp_ntz")), history)
    value = F.col("ltv")
    columns = []
    for arm, side in ((experiment.control, "ctrl"), (experiment.test, "test")):
        of_arm = F.when(F.col("treatment") == arm, value)
        columns += [
            F.avg(of_arm).alias(f"avg_metric_value_{side}"),
            F.stddev_pop(of_arm).alias(f"stddev_metric_value_{side}"),
            F.count(of_arm).alias(f"num_customers_{side}"),
        ]
    compared = valued.groupBy("age_days").agg(*columns)
    every_age = entities.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, ages))).alias("age_days"))
    rows = every_age.join(compared, "age_days", "left").fillna(0, ["num_customers_ctrl", "num_customers_test"])
    tested = with_tests(
        rows.withColumns(
            {"metric_type": F.lit(CONTINUOUS), "raw_delta": F.col("avg_metric_value_test") - F.col("avg_metric_value_ctrl")}
        ),
        experiment,
    )
    return tested.select(
        "age_days",
        "avg_metric_value_ctrl",
        "avg_metric_value_test",
        "num_customers_ctrl",
        "num_customers_test",
        "raw_delta",
        "p_value",
        "ci_lower",
        "ci_upper",
    )
