"""Hypothesis tests, intervals, detectable effects and false-discovery control.

All statistics are column expressions over comparison rows (one per segment and
metric), so every segment of every scorecard is tested in one projection, and
the multiple-testing correction is a window over each family.

By metric type, with means ``m``, population SDs ``s``, sizes ``n``, control
``c``, test ``t`` and ``d = m_t - m_c``:

* ``BOOLEAN``: unpooled z-test, ``se = sqrt(m_c(1-m_c)/n_c + m_t(1-m_t)/n_t)``;
  undefined when either ``n < 2`` or both means are 0 or 1.
* ``CONTINUOUS``: Welch t-test, ``se = sqrt(a + b)`` with ``a = s_c^2/n_c``,
  ``b = s_t^2/n_t`` and Welch-Satterthwaite ``nu``; the p-value uses fractional
  ``nu`` and the quantiles ``floor(nu)``; undefined when either ``n < 2`` or
  both SDs are 0.
* ``RATIO``: the standard error of ``CONTINUOUS`` with normal quantiles.

Every test reports ``CI = d -/+ q se`` and ``MDE = (q + q_power) se``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.functions.distributions import (
    normal_quantile,
    normal_two_sided_p,
    student_t_quantile,
    student_t_two_sided_p,
)
from armscope.operators.metrics import BOOLEAN, CONTINUOUS, RATIO


def _standard_errors() -> dict[str, Column]:
    """Standard error ``se`` and Welch degrees of freedom ``nu``; NULL where a test is undefined."""
    mc, mt = F.col("avg_metric_value_ctrl"), F.col("avg_metric_value_test")
    sc, st = F.col("stddev_metric_value_ctrl"), F.col("stddev_metric_value_test")
    nc, nt = F.col("num_customers_ctrl").cast("double"), F.col("num_customers_test").cast("double")
    kind = F.col("metric_type")

    sized = nc.isNotNull() & nt.isNotNull() & (nc >= 2) & (nt >= 2)
    bool_degenerate = mc.isin(0.0, 1.0) & mt.isin(0.0, 1.0)
    spread_degenerate = (sc == 0) & (st == 0)
    is_bool = kind == BOOLEAN
    is_spread = kind.isin(CONTINUOUS, RATIO)
    defined = sized & ((is_bool & ~bool_degenerate) | (is_spread & ~spread_degenerate))

    a = sc * sc / nc
    b = st * st / nt
    se = F.when(is_bool, F.sqrt(mc * (1 - mc) / nc + mt * (1 - mt) / nt)).when(is_spread, F.sqrt(a + b))
    nu = F.when(kind == CONTINUOUS, (a + b) * (a + b) / (a * a / (nc - 1) + b * b / (nt - 1)))
    return {"se": F.when(defined, se), "nu": F.when(defined, nu)}


def with_tests(comparison: DataFrame, experiment: Experiment = DEFAULT) -> DataFrame:
    """Comparison rows plus unrounded ``se, nu, p_value, ci_lower, ci_upper, mde``."""
    # se and nu are staged as columns so each is evaluated once per row.
    return comparison.withColumns(_standard_errors()).withColumns(_tests_from_staged(experiment))


def _tests_from_staged(experiment: Experiment) -> dict[str, Column]:
    mc, mt = F.col("avg_metric_value_ctrl"), F.col("avg_metric_value_test")
    kind = F.col("metric_type")
    d = mt - mc
    se, nu = F.col("se"), F.col("nu")
    level = 1 - (1 - experiment.confidence) / 2
    normal = kind.isin(BOOLEAN, RATIO)
    k = F.floor(nu).cast("double")
    q = F.when(normal, F.lit(normal_quantile(level))).when(kind == CONTINUOUS, student_t_quantile(level, k))
    q_power = F.when(normal, F.lit(normal_quantile(experiment.power))).when(
        kind == CONTINUOUS, student_t_quantile(experiment.power, k)
    )
    stat = d / se
    p = F.when(normal, normal_two_sided_p(stat)).when(kind == CONTINUOUS, student_t_two_sided_p(stat, nu))
    defined = se.isNotNull()
    return {
        "p_value": F.when(defined, p),
        "ci_lower": F.when(defined, d - q * se),
        "ci_upper": F.when(defined, d + q * se),
        "mde": F.when(defined, (q + q_power) * se),
    }


TEST_RESULT_COLUMNS = ("metric_name", "p_value", "ci_lower", "ci_upper", "mde")


def hypothesis_results(comparison: DataFrame, metric_type: str, experiment: Experiment = DEFAULT) -> DataFrame:
    """Unrounded ``metric_name, p_value, ci_lower, ci_upper, mde`` of the metrics of one type."""
    rows = comparison.where(F.col("metric_type") == metric_type)
    return with_tests(rows, experiment).select(*TEST_RESULT_COLUMNS)


def p_values(tested: DataFrame) -> DataFrame:
    """``metric_name, metric_type, p_value`` rounded half away from zero to 4 decimals."""
    return tested.select("metric_name", "metric_type", F.round("p_value", 4).alias("p_value"))


def ci_label(lower: Column, upper: Column, kind: Column) -> Column:
    """Readable interval: percentage points (2 decimals) for 0/1 and ratio metrics, 3 decimals otherwise."""
    pct = F.format_string("[%.2f%%, %.2f%%]", F.round(lower * 100, 2), F.round(upper * 100, 2))
    plain = F.format_string("[%.3f, %.3f]", F.round(lower, 3), F.round(upper, 3))
    defined = lower.isNotNull() & upper.isNotNull()
    return F.when(defined & kind.isin(BOOLEAN, RATIO), pct).when(defined & (kind == CONTINUOUS), plain)


def confidence_intervals(tested: DataFrame) -> DataFrame:
    """``metric_name, ci_lower, ci_upper, ci_label`` with unrounded bounds."""
    return tested.select(
        "metric_name", "ci_lower", "ci_upper", ci_label(F.col("ci_lower"), F.col("ci_upper"), F.col("metric_type")).alias("ci_label")
    )


def detectable_effects(tested: DataFrame) -> DataFrame:
    """``metric_name, mde`` rounded half away from zero to 4 decimals."""
    return tested.select("metric_name", F.round("mde", 4).alias("mde"))


EVALUATION_COLUMNS = (
    "metric_name",
    "avg_metric_value_ctrl",
    "avg_metric_value_test",
    "raw_delta",
    "relative_delta",
    "mde",
    "p_value",
    "ci_lower",
    "ci_upper",
)


def evaluate(tested: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report rows: means, deltas, rounded MDE and p-value, and the interval bounds."""
    return tested.select(
        *by,
        "metric_name",
        "avg_metric_value_ctrl",
        "avg_metric_value_test",
        "raw_delta",
        "relative_delta",
        F.round("mde", 4).alias("mde"),
        F.round("p_value", 4).alias("p_value"),
        "ci_lower",
        "ci_upper",
    )


def harmonic_number(m: Column) -> Column:
    """``1 + 1/2 + ... + 1/m`` (0 for ``m < 1``)."""
    terms = F.sequence(F.lit(1), F.greatest(m, F.lit(1)))
    total = F.aggregate(terms, F.lit(0.0), lambda acc, i: acc + 1.0 / i)
    return F.when(m >= 1, total).otherwise(F.lit(0.0))


def fdr_control(results: DataFrame, family: Sequence[str] = (), alpha: float = 0.05, p_col: str = "p_value") -> DataFrame:
    """Benjamini-Yekutieli step-up control within each family.

    Adds ``rank``-based ``threshold = alpha k / (m H_m)`` (NULL for a NULL p) and
    ``rejected``: with ``m`` the non-NULL p-values of the family sorted ascending,
    ranks ``1..k`` are rejected for the largest ``k`` with ``p_k <= threshold_k``,
    even where a smaller rank misses its own threshold. The family table is tiny
    (segments x metrics), so the windows cost nothing.
    """
    keys = [F.col(c) for c in family] or [F.lit(0)]
    whole = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(F.col(p_col).asc_nulls_last(), F.col("metric_name"))
    p = F.col(p_col)
    ranked = results.withColumns(
        {"_rank": F.row_number().over(ordered), "_m": F.count(p).over(whole)}
    )
    threshold = F.when(p.isNotNull(), F.lit(alpha) * F.col("_rank") / (F.col("_m") * harmonic_number(F.col("_m"))))
    staged = ranked.withColumn("threshold", threshold)
    passing = F.max(F.when(p <= F.col("threshold"), F.col("_rank"))).over(whole)
    decided = staged.withColumn("_k", passing)
    rejected = F.coalesce(p.isNotNull() & (F.col("_rank") <= F.col("_k")), F.lit(False))
    return decided.withColumn("rejected", rejected).drop("_rank", "_m", "_k")


def verdict(rejected: Column, raw_delta: Column, good_direction: Column) -> Column:
    """``worse`` if rejected and moving against the good direction, ``better`` if otherwise rejected."""
    against = F.when(good_direction == "DECREASING", raw_delta > 0).otherwise(raw_delta < 0)
    return (
        F.when(rejected & F.coalesce(against, F.lit(False)), F.lit("worse"))
        .when(rejected, F.lit("better"))
        .otherwise(F.lit("inconclusive"))
    )


def verdicts(decided: DataFrame) -> DataFrame:
    """``metric_name, good_direction, rejected, verdict``."""
    return decided.select(
        "metric_name",
        "good_direction",
        "rejected",
        verdict(F.col("rejected"), F.col("raw_delta"), F.col("good_direction")).alias("verdict"),
    )


def cohort_gate(comparison: DataFrame, by: Sequence[str], min_n: int = DEFAULT.min_cohort) -> DataFrame:
    """Per segment, each arm's largest size over its metrics and whether both reach ``min_n``."""
    sizes = comparison.groupBy(*by).agg(
        F.max("num_customers_ctrl").alias("n_ctrl_max"), F.max("num_customers_test").alias("n_test_max")
    )
    return sizes.withColumn("testable", gate(F.col("n_ctrl_max"), F.col("n_test_max"), min_n))


def gate(n_ctrl_max: Column, n_test_max: Column, min_n: int) -> Column:
    """True iff both arm sizes are present and at least ``min_n``."""
    return F.coalesce((n_ctrl_max >= min_n) & (n_test_max >= min_n), F.lit(False))
