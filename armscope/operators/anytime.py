"""The flagship comparison day by day, with intervals that hold however often one looks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, FUNNEL_STEPS, Experiment
from armscope.functions.columns import entity_key
from armscope.operators.history import value_at
from armscope.operators.metrics import CONTINUOUS, Metric, compare_arms
from armscope.operators.scorecard import CONVERSION_METRICS, cumulative_moments

#: Lifetime value with one value per unit, so every unit counts in the size.
UNIT_LTV = Metric("ltv", CONTINUOUS, "ltv", "entity_id")
METRICS = (*CONVERSION_METRICS, UNIT_LTV)


def step_times(milestones: DataFrame) -> DataFrame:
    """When each milestone entity first reached every funnel step: ``entity_id, ver_at, ft_at, sub_at, ref_at``."""
    return milestones.groupBy(entity_key().alias("entity_id")).agg(*[F.min(at).alias(f"{step}_at") for step, at in FUNNEL_STEPS.items()])


def matured_units(entities: DataFrame, milestones: DataFrame, history: DataFrame, age_days: int, experiment: Experiment = DEFAULT) -> DataFrame:
    """Units of both arms as they stood ``age_days`` after first exposure: their ``moment``, funnel flags and ``ltv``.

    Every unit is judged at the same age, so its values never change once they count.
    """
    arms = entities.where(F.col("treatment").isin(*experiment.arms) & F.col("first_exposed_at").isNotNull())
    moments = arms.select("entity_id", "user_id", "treatment", (F.col("first_exposed_at") + F.make_dt_interval(F.lit(age_days))).alias("moment"))
    valued = value_at(moments, history).join(step_times(milestones), "entity_id", "left")
    flags = [F.coalesce((F.col(f"{step}_at") <= F.col("moment")).cast("int"), F.lit(0)).alias(f"{step}_converted") for step in FUNNEL_STEPS]
    return valued.select("entity_id", "treatment", "moment", "ltv", *flags)


def anytime_scorecard(entities: DataFrame, milestones: DataFrame, history: DataFrame, age_days: int = 14, experiment: Experiment = DEFAULT) -> DataFrame:
    """The flagship metrics of all units that have reached ``age_days`` since first exposure, as of each day."""
    units = matured_units(entities, milestones, history, age_days, experiment)
    return compare_daily(units.withColumn("look_date", F.to_date("moment")), METRICS, experiment=experiment)


def compare_daily(units: DataFrame, metrics: Sequence[Metric], expected_effect: float = 0.05, experiment: Experiment = DEFAULT) -> DataFrame:
    """One row per metric and ``look_date`` of the units, over all units up to that day.

    The intervals form a confidence sequence (a normal mixture): with no effect, at most a share of
    ``1 - experiment.confidence`` of experiments ever exclude 0, on whichever day one stops. They are
    narrowest for effects of about ``expected_effect`` standard deviations. ``decided`` stays true from the first day on which a
    metric's interval excludes 0. An arm with fewer than two units or no spread in both arms gives no interval.

    Units are added up once per day; the running totals are those of a few hundred rows.
    """
    moments = cumulative_moments(units, metrics, "look_date", experiment.arms)
    compared = compare_arms(moments, metrics, ("look_date",), experiment).coalesce(1)
    n_ctrl, n_test = F.col("num_customers_ctrl"), F.col("num_customers_test")
    sizes = [F.when(n >= 2, n.cast("double")) for n in (n_ctrl, n_test)]
    error = F.sqrt(F.col("stddev_metric_value_ctrl") ** 2 / sizes[0] + F.col("stddev_metric_value_test") ** 2 / sizes[1])
    # How much the data so far outweigh the expectation.
    gained = expected_effect**2 * sizes[0] * sizes[1] / (sizes[0] + sizes[1])
    reach = error * F.sqrt((1 + 1 / gained) * (F.log1p(gained) - 2 * math.log(1 - experiment.confidence)))
    known = compared.withColumn("reach", F.when(error > 0, reach))
    so_far = Window.partitionBy("metric_name").orderBy("look_date")
    return known.select(
        "look_date",
        "metric_name",
        "avg_metric_value_ctrl",
        "avg_metric_value_test",
        "num_customers_ctrl",
        "num_customers_test",
        "raw_delta",
        (F.col("raw_delta") - F.col("reach")).alias("ci_lower"),
        (F.col("raw_delta") + F.col("reach")).alias("ci_upper"),
        F.max(F.coalesce(F.abs("raw_delta") > F.col("reach"), F.lit(False))).over(so_far).alias("decided"),
    )
