"""Distributions of value and engagement: summaries, correlations, histograms, densities.

Summaries drop NULL grouping keys. Percentiles are exact and linearly
interpolated (``percentile``); its buffer holds one count per *distinct* value of
a group, which stays small for prices and day counts however many rows a group
has. Histograms and densities first collapse equal values into counts per group,
so a group holding a third of all rows becomes a short list of (value, count)
pairs before anything is joined or expanded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.functions.columns import reached
from armscope.operators.identity import ANALYSIS_TABLES_SQL, stitch_exposures
from armscope.sources.schemas import ENGAGEMENT_COLUMNS

QUANTILES = (0.5, 0.95)


def _drop_null_keys(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.dropna(subset=list(by)) if by else rows


def value_summary(
    rows: DataFrame,
    by: Sequence[str],
    column: str = "ltv",
    exact: bool = True,
    accuracy: int = 10000,
) -> DataFrame:
    """``*by, mean_<c>, median_<c>, p95_<c>, n`` over non-NULL values, NULL groups dropped.

    ``n`` counts non-NULL values (0 for a group with none, whose statistics are
    NULL). ``exact=False`` uses ``percentile_approx`` with rank error
    ``1/accuracy`` of ``n`` and no interpolation.
    """
    value = F.col(column).cast("double")
    if exact:
        qs = F.percentile(value, list(QUANTILES))
    else:
        qs = F.percentile_approx(value, list(QUANTILES), accuracy)
    grouped = _drop_null_keys(rows, by).groupBy(*by).agg(
        F.avg(value).alias(f"mean_{column}"), qs.alias("_q"), F.count(value).alias("n")
    )
    return grouped.select(
        *by,
        f"mean_{column}",
        F.col("_q")[0].alias(f"median_{column}"),
        F.col("_q")[1].alias(f"p95_{column}"),
        "n",
    )


def ltv_summary(users: DataFrame, by: Sequence[str], exact: bool = True) -> DataFrame:
    """Value statistics over users with a value, per group."""
    return value_summary(users.where(F.col("ltv").isNotNull()), by, "ltv", exact)


def ltv_summary_by_billing(properties: DataFrame) -> DataFrame:
    """Value statistics per billing period over all properties rows, exposed or not."""
    return value_summary(properties, ["initial_billing_period"], "ltv")


def ltv_summary_by_platform_billing(users: DataFrame) -> DataFrame:
    """Mean value and row count per platform and billing period, NULL groups dropped."""
    by = ["client_platform", "initial_billing_period"]
    valued = _drop_null_keys(users.where(F.col("ltv").isNotNull()), by)
    return valued.groupBy(*by).agg(F.avg("ltv").alias("mean_ltv"), F.count("*").alias("n"))


ENGAGEMENT = {
    "days": "count_days_active_in_first_7_days_of_trial",
    "1day_events": "count_events_in_first_1_day_of_trial",
    "7day_events": "count_events_in_first_7_days_of_trial",
}


def engagement_summary(users: DataFrame, by: Sequence[str] = ("treatment", "client_platform")) -> DataFrame:
    """Exact median and mean of each trial engagement counter per group (NULL groups dropped)."""
    aggs: list[Column] = []
    for name, col in ENGAGEMENT.items():
        value = F.col(col).cast("double")
        aggs += [F.median(value).alias(f"median_{name}"), F.avg(value).alias(f"mean_{name}")]
    return _drop_null_keys(users, by).groupBy(*by).agg(*aggs)


def correlations(rows: DataFrame, variables: dict[str, Column]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``variables`` as rows ``x, y, r``.

    Each pair uses the rows where both values are present (``regr_*`` aggregates
    skip incomplete pairs); r is NULL with fewer than two such rows or zero
    variance. One global aggregation with map-side partial buffers computes all
    pairs; the matrix is then unpivoted with ``inline``.
    """
    names = list(variables)
    cols = {n: variables[n].cast("double") for n in names}
    aggs: list[Column] = []
    for a, b in combinations(names, 2):
        aggs += [
            F.regr_sxy(cols[b], cols[a]).alias(f"sxy_{a}_{b}"),
            F.regr_sxx(cols[b], cols[a]).alias(f"sxx_{a}_{b}"),
            F.regr_syy(cols[b], cols[a]).alias(f"syy_{a}_{b}"),
        ]
    for a in names:
        aggs.append(F.regr_sxx(cols[a], cols[a]).alias(f"var_{a}"))
    moments = rows.agg(*aggs)
    entries: list[Column] = []
    for a in names:
        diag = F.when(F.col(f"var_{a}") > 0, F.lit(1.0))
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(a).alias("y"), diag.alias("r")))
    for a, b in combinations(names, 2):
        denom = F.sqrt(F.col(f"sxx_{a}_{b}") * F.col(f"syy_{a}_{b}"))
        r = F.when(denom > 0, F.col(f"sxy_{a}_{b}") / denom)
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
        entries.append(F.struct(F.lit(b).alias("x"), F.lit(a).alias("y"), r.alias("r")))
    return moments.select(F.inline(F.array(*entries)))


def _engagement_variables() -> dict[str, Column]:
    return {
        "days": F.col("count_days_active_in_first_7_days_of_trial"),
        "events_1day": F.col("count_events_in_first_1_day_of_trial"),
        "events_7day": F.col("count_events_in_first_7_days_of_trial"),
    }


def corr_engagement_subscription(users: DataFrame) -> DataFrame:
    """Correlations among the engagement counters and ``sub_converted``."""
    return correlations(users, {**_engagement_variables(), "sub_converted": F.col("sub_converted")})


def corr_engagement_ltv(users: DataFrame) -> DataFrame:
    """Correlations among the engagement counters and value with NULL read as 0."""
    return correlations(users, {**_engagement_variables(), "ltv": F.coalesce(F.col("ltv"), F.lit(0.0))})


def _value_counts(rows: DataFrame, by: Sequence[str], column: str) -> tuple[DataFrame, DataFrame]:
    # (group, value, count) pairs and per-group n, min, max and sample SD, from one scan.
    present = rows.where(F.col(column).isNotNull()).dropna(subset=list(by))
    value = F.col(column).cast("double")
    counts = present.groupBy(*by, value.alias("v")).agg(F.count("*").alias("w"))
    stats = present.groupBy(*by).agg(
        F.count("*").alias("group_n"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        F.stddev_samp(value).alias("sd"),
    )
    return counts, stats


def histogram(rows: DataFrame, column: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram per group with the group's own edges.

    Bin ``i`` (1..bins) covers ``[lo + (i-1) w, lo + i w)`` with ``w = (hi - lo) / bins``;
    the maximum falls in the last bin; empty bins are listed with ``n = 0``.
    A constant group has one bin with equal edges and NULL density.
    Returns ``*by, bin, bin_lower, bin_upper, n, density``.
    """
    counts, stats = _value_counts(rows, by, column)
    width = (F.col("hi") - F.col("lo")) / bins
    placed = counts.join(stats, list(by)).select(
        *by,
        F.when(
            F.col("hi") > F.col("lo"),
            F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1),
        )
        .otherwise(F.lit(1))
        .alias("bin"),
        "w",
    )
    filled = placed.groupBy(*by, "bin").agg(F.sum("w").alias("n"))
    n_bins = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    out = grid.join(filled, [*by, "bin"], "left")
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("hi") > F.col("lo"), F.col("lo") + F.col("bin") * width).otherwise(F.col("lo"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    density = F.when(F.col("hi") > F.col("lo"), n / (F.col("group_n") * width))
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") > F.col("lo"), lower).otherwise(F.col("lo")).alias("bin_lower"),
        upper.alias("bin_upper"),
        n.alias("n"),
        density.alias("density"),
    )


def density(rows: DataFrame, column: str, by: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced points from min to max.

    Bandwidth is Scott's rule, ``h = s n^(-1/5)`` with the sample SD ``s``. Groups
    with fewer than two values or ``s = 0`` give no rows. Equal values are
    collapsed into weights first, so the work is distinct values x points.
    Returns ``*by, point, x, density``.
    """
    counts, stats = _value_counts(rows, by, column)
    usable = stats.where((F.col("group_n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("group_n").cast("double"), F.lit(-0.2))
    )
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid = usable.select(
        *by, "group_n", "lo", "h", step.alias("step"), F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", F.col("lo") + F.col("point") * F.col("step"))
    u = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("w") * F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    summed = grid.join(counts, list(by)).groupBy(*by, "point", "x", "group_n", "h").agg(F.sum(kernel).alias("k"))
    return summed.select(
        *by,
        F.col("point").cast("int").alias("point"),
        "x",
        (F.col("k") / (F.col("group_n") * F.col("h"))).alias("density"),
    )


def _valued_groups(users: DataFrame) -> DataFrame:
    return users.where(F.col("ltv").isNotNull())


def ltv_histogram(users: DataFrame, bins: int = 30) -> DataFrame:
    """Value histogram per platform and arm."""
    return histogram(_valued_groups(users), "ltv", ["client_platform", "treatment"], bins)


def ltv_density(users: DataFrame, points: int = 200) -> DataFrame:
    """Value kernel density per platform and arm."""
    return density(_valued_groups(users), "ltv", ["client_platform", "treatment"], points)


def exposure_outcomes(exposures: DataFrame, milestones: DataFrame, clean: DataFrame, properties: DataFrame) -> DataFrame:
    """Exposure-level rows with engagement, zero-filled value and trial/subscription flags."""
    stitched = stitch_exposures(exposures, milestones, clean, properties.select("user_id", "ltv", *ENGAGEMENT_COLUMNS))
    return stitched.select(
        *[c for c in stitched.columns if c not in ("ltv", *ENGAGEMENT_COLUMNS)],
        F.coalesce(F.col("ltv"), F.lit(0.0)).alias("ltv"),
        reached("free_trial_started_at").alias("ft_converted"),
        reached("subscription_started_at").alias("sub_converted"),
        *ENGAGEMENT_COLUMNS,
    )


def engagement_curve(exposures: DataFrame, milestones: DataFrame, clean: DataFrame, properties: DataFrame) -> DataFrame:
    """Per arm, platform and days active: distinct users and rates and value weighted by exposures.

    Exposures are counted per browser, arm and platform before the join, so a browser with many
    costs one row.
    """
    days = "count_days_active_in_first_7_days_of_trial"
    counted = exposures.groupBy("anonymous_id", "treatment", "client_platform").agg(F.count("*").alias("n_exposures"))
    rows = exposure_outcomes(counted, milestones, clean, properties).dropna(subset=["treatment", "client_platform", days])

    def weighted(column: str) -> Column:
        return F.sum(F.col(column).cast("double") * F.col("n_exposures")) / F.sum("n_exposures")

    return rows.groupBy("treatment", "client_platform", F.col(days).alias("days_active")).agg(
        F.count_distinct("user_id").alias("users_ct"),
        weighted("ft_converted").alias("free_trial_rate"),
        weighted("sub_converted").alias("sub_rate"),
        weighted("ltv").alias("avg_ltv"),
    )


# --- Reference SQL (DuckDB dialect) over the raw tables, written row by row -------------


def _summary_sql(source: str, by: str, where: str) -> str:
    return ANALYSIS_TABLES_SQL + (
        f"SELECT {by}, AVG(ltv) AS mean_ltv, quantile_cont(ltv, 0.5) AS median_ltv, "
        f"quantile_cont(ltv, 0.95) AS p95_ltv, COUNT(ltv) AS n FROM {source} WHERE {where} GROUP BY {by}"
    )


LTV_SUMMARY_BY_ARM_SQL = _summary_sql("users", "treatment", "ltv IS NOT NULL AND treatment IS NOT NULL")
LTV_SUMMARY_BY_ARM_PLATFORM_SQL = _summary_sql(
    "users", "treatment, client_platform",
    "ltv IS NOT NULL AND treatment IS NOT NULL AND client_platform IS NOT NULL")
LTV_SUMMARY_BY_PLATFORM_SQL = _summary_sql("users", "client_platform", "ltv IS NOT NULL AND client_platform IS NOT NULL")
LTV_SUMMARY_BY_BILLING_SQL = _summary_sql("props", "initial_billing_period", "initial_billing_period IS NOT NULL")
LTV_SUMMARY_BY_PLATFORM_BILLING_SQL = ANALYSIS_TABLES_SQL + """
SELECT client_platform, initial_billing_period, AVG(ltv) AS mean_ltv, COUNT(*) AS n
FROM users
WHERE ltv IS NOT NULL AND client_platform IS NOT NULL AND initial_billing_period IS NOT NULL
GROUP BY client_platform, initial_billing_period
"""

ENGAGEMENT_SUMMARY_SQL = ANALYSIS_TABLES_SQL + """
SELECT treatment, client_platform,
  quantile_cont(count_days_active_in_first_7_days_of_trial, 0.5) AS median_days,
  AVG(count_days_active_in_first_7_days_of_trial) AS mean_days,
  quantile_cont(count_events_in_first_1_day_of_trial, 0.5) AS median_1day_events,
  AVG(count_events_in_first_1_day_of_trial) AS mean_1day_events,
  quantile_cont(count_events_in_first_7_days_of_trial, 0.5) AS median_7day_events,
  AVG(count_events_in_first_7_days_of_trial) AS mean_7day_events
FROM users WHERE treatment IS NOT NULL AND client_platform IS NOT NULL
GROUP BY treatment, client_platform
"""


def _correlation_sql(variables: dict[str, str]) -> str:
    parts = []
    for x, ex in variables.items():
        for y, ey in variables.items():
            sxx = f"regr_sxx(({ey})::DOUBLE, ({ex})::DOUBLE)"
            syy = f"regr_syy(({ey})::DOUBLE, ({ex})::DOUBLE)"
            sxy = f"regr_sxy(({ey})::DOUBLE, ({ex})::DOUBLE)"
            r = f"CASE WHEN {sxx} > 0 AND {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END"
            if x == y:
                r = f"CASE WHEN {sxx} > 0 THEN 1.0 END"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {r} AS r FROM users")
    return ANALYSIS_TABLES_SQL + " UNION ALL ".join(parts)


_ENGAGEMENT_VARIABLES_SQL = {
    "days": "count_days_active_in_first_7_days_of_trial",
    "events_1day": "count_events_in_first_1_day_of_trial",
    "events_7day": "count_events_in_first_7_days_of_trial",
}
CORR_ENGAGEMENT_SUBSCRIPTION_SQL = _correlation_sql({**_ENGAGEMENT_VARIABLES_SQL, "sub_converted": "sub_converted"})
CORR_ENGAGEMENT_LTV_SQL = _correlation_sql({**_ENGAGEMENT_VARIABLES_SQL, "ltv": "COALESCE(ltv, 0)"})

LTV_HISTOGRAM_SQL = ANALYSIS_TABLES_SQL + """
, v AS (SELECT client_platform, treatment, ltv FROM users
        WHERE ltv IS NOT NULL AND treatment IS NOT NULL AND client_platform IS NOT NULL),
s AS (SELECT client_platform, treatment, COUNT(*) AS group_n, MIN(ltv) AS lo, MAX(ltv) AS hi,
             (MAX(ltv) - MIN(ltv)) / 30 AS w FROM v GROUP BY client_platform, treatment),
grid AS (SELECT s.*, UNNEST(generate_series(1, CASE WHEN hi > lo THEN 30 ELSE 1 END)) AS bin FROM s),
placed AS (SELECT v.client_platform, v.treatment,
                  CASE WHEN s.hi > s.lo THEN LEAST(30, CAST(FLOOR((v.ltv - s.lo) / s.w) AS INTEGER) + 1) ELSE 1 END AS bin
           FROM v JOIN s ON v.client_platform = s.client_platform AND v.treatment = s.treatment),
counts AS (SELECT client_platform, treatment, bin, COUNT(*) AS n FROM placed GROUP BY ALL)
SELECT g.client_platform, g.treatment, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN g.hi > g.lo THEN g.lo + (g.bin - 1) * g.w ELSE g.lo END AS bin_lower,
       CASE WHEN g.hi > g.lo THEN g.lo + g.bin * g.w ELSE g.lo END AS bin_upper,
       COALESCE(c.n, 0) AS n,
       CASE WHEN g.hi > g.lo THEN COALESCE(c.n, 0) / (g.group_n * g.w) END AS density
FROM grid g LEFT JOIN counts c
  ON g.client_platform = c.client_platform AND g.treatment = c.treatment AND g.bin = c.bin
"""

LTV_DENSITY_SQL = ANALYSIS_TABLES_SQL + """
, v AS (SELECT client_platform, treatment, ltv FROM users
        WHERE ltv IS NOT NULL AND treatment IS NOT NULL AND client_platform IS NOT NULL),
s AS (SELECT client_platform, treatment, COUNT(*) AS group_n, MIN(ltv) AS lo, MAX(ltv) AS hi,
             stddev_samp(ltv) AS sd FROM v GROUP BY client_platform, treatment),
u AS (SELECT *, sd * pow(group_n, -0.2) AS h FROM s WHERE group_n >= 2 AND sd > 0),
grid AS (SELECT u.*, UNNEST(generate_series(0, 199)) AS point FROM u)
SELECT g.client_platform, g.treatment, CAST(g.point AS INTEGER) AS point,
       g.lo + g.point * (g.hi - g.lo) / 199 AS x,
       SUM(exp(-0.5 * pow((g.lo + g.point * (g.hi - g.lo) / 199 - v.ltv) / g.h, 2)) / sqrt(2 * pi()))
         / (g.group_n * g.h) AS density
FROM grid g JOIN v ON g.client_platform = v.client_platform AND g.treatment = v.treatment
GROUP BY g.client_platform, g.treatment, g.point, g.lo, g.hi, g.group_n, g.h
"""

_OUTCOMES_CTE = """,
outcomes AS (
  SELECT s.*, COALESCE(p.ltv, 0) AS ltv,
         CASE WHEN s.free_trial_started_at IS NOT NULL THEN 1 ELSE 0 END AS ft_converted,
         CASE WHEN s.subscription_started_at IS NOT NULL THEN 1 ELSE 0 END AS sub_converted,
         p.count_days_active_in_first_7_days_of_trial, p.count_events_in_first_7_days_of_trial,
         p.count_events_in_first_1_day_of_trial
  FROM stitched s LEFT JOIN props p ON s.user_id = p.user_id
)
"""

EXPOSURE_OUTCOMES_SQL = ANALYSIS_TABLES_SQL.rstrip() + _OUTCOMES_CTE + "SELECT * FROM outcomes"

ENGAGEMENT_CURVE_SQL = ANALYSIS_TABLES_SQL.rstrip() + _OUTCOMES_CTE + """
SELECT treatment, client_platform, count_days_active_in_first_7_days_of_trial AS days_active,
       COUNT(DISTINCT user_id) AS users_ct, AVG(ft_converted) AS free_trial_rate,
       AVG(sub_converted) AS sub_rate, AVG(ltv) AS avg_ltv
FROM outcomes
WHERE treatment IS NOT NULL AND client_platform IS NOT NULL
  AND count_days_active_in_first_7_days_of_trial IS NOT NULL
GROUP BY treatment, client_platform, count_days_active_in_first_7_days_of_trial
"""
