"""Scorecards: moments, comparison, tests, gating, false-discovery control and verdicts.

:func:`scorecard` chains the steps for any set of metrics, segments and unit rows
as one lazy plan: one distributed aggregation over the unit rows, then
projections and windows over the small comparison table. Segmented scorecards
form one false-discovery family per segment and gate segments whose arms are too
small. The eight configurations below are the experiment's standard report.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.operators.identity import with_properties
from armscope.operators.inference import fdr_control, gate, verdict, with_tests
from armscope.operators.metrics import BOOLEAN, CONTINUOUS, RATIO, TOTAL, Metric, arm_moments, attach_metric_specs, compare_arms, with_totals

SCORECARD_COLUMNS = (
    "metric_name",
    "metric_type",
    "avg_metric_value_ctrl",
    "avg_metric_value_test",
    "num_customers_ctrl",
    "num_customers_test",
    "raw_delta",
    "relative_delta",
    "mde",
    "p_value",
    "ci_lower",
    "ci_upper",
    "rejected",
    "verdict",
)

SEGMENT = "client_platform"


def comparison(
    units: DataFrame,
    metrics: Sequence[Metric],
    specs: DataFrame | None = None,
    by: Sequence[str] = (),
    experiment: Experiment = DEFAULT,
    total: bool = False,
) -> DataFrame:
    """Comparison rows (with ``good_direction`` when ``specs`` is given); NULL segments dropped.

    ``total`` adds rows that compare all units, marked by :data:`~armscope.operators.metrics.TOTAL`.
    """
    if total:
        moments = with_totals(arm_moments(units, metrics, by, weighted=True), *by)
        by = (TOTAL, *by)
    else:
        moments = arm_moments(units.dropna(subset=list(by)) if by else units, metrics, by)
    # The comparison has one row per segment and metric whatever the data volume, so it
    # is gathered into one partition: the family windows and the catalogue lookup that
    # follow then need no further exchange.
    cmp = compare_arms(moments, metrics, by, experiment).coalesce(1)
    return attach_metric_specs(cmp, specs) if specs is not None else cmp


def scorecard(
    units: DataFrame,
    metrics: Sequence[Metric],
    specs: DataFrame,
    by: Sequence[str] = (),
    experiment: Experiment = DEFAULT,
    total: bool = False,
) -> DataFrame:
    """Test control against test for every metric (and segment) of ``units``.

    Returns ``*by`` then :data:`SCORECARD_COLUMNS`, plus ``testable`` when
    segmented. p-value and MDE are rounded half away from zero to 4 decimals and
    false-discovery control runs on the rounded p-values, one family per segment.
    A segment is testable when both arms' largest size over its metrics reaches
    ``experiment.min_cohort``; otherwise its statistics are NULL and nothing in
    it is rejected. ``total`` adds the scorecard of all units to that of their segments, marked by
    :data:`~armscope.operators.metrics.TOTAL`; it is a family of its own and always testable.
    """
    tested = with_tests(comparison(units, metrics, specs, by, experiment, total), experiment)
    if total:
        by = (TOTAL, *by)
    if by:
        seg = Window.partitionBy(*by)
        testable = gate(
            F.max("num_customers_ctrl").over(seg), F.max("num_customers_test").over(seg), experiment.min_cohort
        )
        tested = tested.withColumn("testable", F.col(TOTAL) | testable if total else testable)
        tested = tested.withColumns(
            {c: F.when(F.col("testable"), F.col(c)) for c in ("p_value", "ci_lower", "ci_upper", "mde")}
        )
    rounded = tested.withColumns({"p_value": F.round("p_value", 4), "mde": F.round("mde", 4)})
    decided = fdr_control(rounded, by, experiment.fdr_alpha)
    judged = decided.withColumn(
        "verdict", verdict(F.col("rejected"), F.col("raw_delta"), F.col("good_direction"))
    )
    return judged.select(*by, *SCORECARD_COLUMNS, *(["testable"] if by else []))


# --- The experiment's metrics -------------------------------------------------------

CONVERSION_METRICS = (
    Metric("ver_conversion", BOOLEAN, "ver_converted", "entity_id"),
    Metric("ft_conversion", BOOLEAN, "ft_converted", "entity_id"),
    Metric("sub_conversion", BOOLEAN, "sub_converted", "entity_id"),
)

# Exposure-level value: mean and SD over all entity rows with missing value as 0,
# but the size counts identified users only.
EXPOSED_LTV = Metric("ltv", CONTINUOUS, "coalesce(ltv, 0D)", "user_id")

OVERALL_METRICS = (*CONVERSION_METRICS, EXPOSED_LTV)
VERIFIED_TO_TRIAL = (Metric("ver_ft_conversion", BOOLEAN, "ft_converted", "user_id"),)
TRIAL_TO_SUBSCRIPTION = (Metric("ft_sub_conversion", BOOLEAN, "sub_converted", "user_id"),)
VALUED_LTV = (Metric("ltv", CONTINUOUS, "ltv", "user_id"),)
# Share of first-week trial events that fall on the first day.
FIRST_DAY_EVENT_SHARE = Metric(
    "first_day_event_share",
    RATIO,
    "try_divide(count_events_in_first_1_day_of_trial, count_events_in_first_7_days_of_trial)",
    "user_id",
)


def overall_units(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Exposed entities with their users' properties (repeated properties rows multiply)."""
    return with_properties(entities, properties)


def identified_units(entities: DataFrame) -> DataFrame:
    """Exposed entities that have a user id ("verified" means identified)."""
    return entities.where(F.col("user_id").isNotNull())


def trial_units(users: DataFrame) -> DataFrame:
    return users.where(F.col("ft_converted") == 1)


def valued_units(users: DataFrame) -> DataFrame:
    return users.where(F.col("ltv").isNotNull())


def ratio_units(users: DataFrame) -> DataFrame:
    """Trial users with a first-day count and a positive first-week count."""
    return users.where(
        F.col("count_events_in_first_1_day_of_trial").isNotNull()
        & (F.col("count_events_in_first_7_days_of_trial") > 0)
    )


def _segments(segmented: bool) -> tuple[str, ...]:
    return (SEGMENT,) if segmented else ()


def scorecard_overall(entities, properties, specs, experiment=DEFAULT, segmented=False, total=False) -> DataFrame:
    """Conversion steps and exposure-level value, one family of four metrics (per segment)."""
    units = overall_units(entities, properties)
    return scorecard(units, OVERALL_METRICS, specs, _segments(segmented), experiment, total)


def verified_to_trial(entities, specs, experiment=DEFAULT, segmented=False, total=False) -> DataFrame:
    """Trial rate among identified entities."""
    return scorecard(identified_units(entities), VERIFIED_TO_TRIAL, specs, _segments(segmented), experiment, total)


def trial_to_subscription(users, specs, experiment=DEFAULT, segmented=False, total=False) -> DataFrame:
    """Subscription rate among users who started a trial."""
    return scorecard(trial_units(users), TRIAL_TO_SUBSCRIPTION, specs, _segments(segmented), experiment, total)


def ltv_per_valued_user(users, specs, experiment=DEFAULT, segmented=False, total=False) -> DataFrame:
    """Value among users who have one."""
    return scorecard(valued_units(users), VALUED_LTV, specs, _segments(segmented), experiment, total)


SOURCE = "utm_source"
NO_SOURCE = "(none)"


def scorecard_by_source(sourced_entities, properties, specs, experiment=DEFAULT) -> DataFrame:
    """The overall scorecard per campaign source of each entity's earliest exposure.

    Sources are kept exactly as logged (``Google`` and ``google`` are separate
    campaigns); entities without a source form the ``(none)`` segment, so direct
    traffic stays in the report. Each source is its own false-discovery family
    and sources whose arms are smaller than ``experiment.min_cohort`` are gated.
    """
    labelled = sourced_entities.withColumn(SOURCE, F.coalesce(F.col(SOURCE), F.lit(NO_SOURCE)))
    return scorecard(overall_units(labelled, properties), OVERALL_METRICS, specs, (SOURCE,), experiment)


def cumulative_moments(
    units: DataFrame, metrics: Sequence[Metric], day: str = "exposure_day", arms: Sequence[str] = DEFAULT.arms
) -> DataFrame:
    """Moments of every metric in both arms over all units with ``day`` up to each day.

    Returns the :func:`arm_moments` columns with ``day`` as the segment, a row for either
    arm on every day, also when only the other arm gained units. Units with a NULL day
    count from the start and have a row of their own. Each day
    contributes additive partial sums (rows, sum, sum of squares, distinct
    units), which a running window adds up, so units are aggregated once rather
    than once per day. Sizes add up only when every unit belongs to one day, as
    entity-level units do (an entity has one earliest exposure).
    """
    entries = [
        F.struct(
            F.lit(m.name).alias("metric_name"),
            m.value_column().cast("double").alias("value"),
            F.col(m.count_by).cast("string").alias("unit"),
            m.where_column().alias("keep"),
        )
        for m in metrics
    ]
    stacked = units.select(day, "treatment", F.inline(F.array(*entries))).where(F.col("keep") & F.col("treatment").isin(*arms))
    daily = stacked.groupBy(day, "metric_name", "treatment").agg(
        F.count("value").alias("n_values"),
        F.sum("value").alias("sum_value"),
        F.sum(F.col("value") * F.col("value")).alias("sum_square"),
        F.count_distinct("unit").alias("n_units"),
    )
    # One row per day and metric with the sums of both arms, so that neither lacks a day.
    sums = ("n_values", "sum_value", "sum_square", "n_units")
    sides = daily.groupBy(day, "metric_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("treatment") == arm, F.col(c))), F.lit(0)).alias(f"{c}_{i}") for i, arm in enumerate(arms) for c in sums]
    )
    upto = Window.partitionBy("metric_name").orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sides.select(day, "metric_name", *[F.sum(c).over(upto).alias(c) for c in sides.columns[2:]])
    arm_rows = [F.struct(F.lit(arm).alias("treatment"), *[F.col(f"{c}_{i}").alias(c) for c in sums]) for i, arm in enumerate(arms)]
    running = totals.select(day, "metric_name", F.inline(F.array(*arm_rows)))
    mean = F.col("sum_value") / F.col("n_values")
    variance = F.greatest(F.col("sum_square") / F.col("n_values") - mean * mean, F.lit(0.0))
    return running.select(
        day,
        "metric_name",
        "treatment",
        F.when(F.col("n_values") > 0, mean).alias("avg_metric_value"),
        F.when(F.col("n_values") > 0, F.sqrt(variance)).alias("stddev_metric_value"),
        F.col("n_units").cast("bigint").alias("num_customers"),
    )


def scorecard_over_time(entities, properties, experiment=DEFAULT) -> DataFrame:
    """The flagship comparison as it stood at the end of each day of exposure.

    For each calendar day of earliest exposure, arms are compared over every
    entity exposed up to that day: ``exposure_day, metric_name, metric_type``,
    both arms' means and sizes, ``raw_delta``, the unadjusted ``p_value`` and the
    interval. Reading p-values day by day is peeking: the curve shows how the
    evidence built up, and the decision stays with the full scorecard.
    Entities with an unknown exposure time count from the start, and a row with a NULL day
    compares them alone; so the last day equals the full scorecard.
    """
    dated = entities.withColumn("exposure_day", F.to_date("first_exposed_at"))
    moments = cumulative_moments(overall_units(dated, properties), OVERALL_METRICS, arms=experiment.arms)
    # Days x metrics x arms rows: small whatever the data volume.
    cmp = compare_arms(moments, OVERALL_METRICS, ("exposure_day",), experiment).coalesce(1)
    tested = with_tests(cmp, experiment)
    return tested.select(
        "exposure_day",
        "metric_name",
        "metric_type",
        "avg_metric_value_ctrl",
        "avg_metric_value_test",
        "num_customers_ctrl",
        "num_customers_test",
        "raw_delta",
        "p_value",
        "ci_lower",
        "ci_upper",
    )


def experiment_report(entities, users, properties, specs, experiment=DEFAULT) -> DataFrame:
    """All eight scorecards as one table tagged by ``scorecard``.

    Unsegmented scorecards carry a NULL platform and ``testable`` true; each
    scorecard keeps its own false-discovery families. A scorecard and the same by platform
    come from one pass over their units.
    """
    parts = {
        ("scorecard_overall", "scorecard_by_platform"): scorecard_overall(entities, properties, specs, experiment, True, True),
        ("verified_to_trial", "verified_to_trial_by_platform"): verified_to_trial(entities, specs, experiment, True, True),
        ("trial_to_subscription", "trial_to_subscription_by_platform"): trial_to_subscription(users, specs, experiment, True, True),
        ("ltv_per_valued_user", "ltv_per_valued_user_by_platform"): ltv_per_valued_user(users, specs, experiment, True, True),
    }
    frames = [
        part.select(F.when(F.col(TOTAL), overall).otherwise(by_platform).alias("scorecard"), SEGMENT, *SCORECARD_COLUMNS, "testable")
        for (overall, by_platform), part in parts.items()
    ]
    return reduce(DataFrame.unionByName, frames)
