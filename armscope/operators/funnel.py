"""Funnel conversion, value and engagement breakdowns by segment.

Three general shapes cover the breakdowns:

* :func:`funnel` counts distinct units and, per step, distinct units that reached
  it, with the rate over *all* units of the group (steps are independent flags).
* :func:`flag_totals` sums flags over rows (no deduplication, no rate).
* :func:`profile` counts distinct units and averages columns over rows.

Grouping keys compare exactly and NULL is a group of its own. Distinct counting
is done by first reducing to one row per (group, unit) and then counting rows,
which needs one shuffle with map-side combine instead of one ``Expand`` copy of
every row per distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.experiment import FUNNEL_STEPS
from armscope.functions.columns import any_flag, entity_key, rate
from armscope.operators.identity import ANALYSIS_TABLES_SQL, with_properties


def funnel(
    units: DataFrame,
    by: Sequence[str],
    unit: str,
    steps: Sequence[str],
    unit_count: str,
    flag_of: dict[str, str] | None = None,
    count_users: bool = False,
) -> DataFrame:
    """Distinct ``unit`` count and per-step conversions and rates for each group.

    Returns ``*by, <unit_count>, [user_ct], <step>_conversion, <step>_rate, ...``.
    ``flag_of`` maps a step to its 0/1 column (default ``<step>_converted``); NULL
    flags count as not reached. ``count_users`` adds ``user_ct``, the distinct
    non-NULL ``user_id`` (which must be determined by ``unit``).
    """
    flag_of = flag_of or {}
    flags = {s: flag_of.get(s, f"{s}_converted") for s in steps}
    per_unit_aggs = [any_flag(col).alias(f"_{s}") for s, col in flags.items()]
    if count_users and unit != "user_id":
        per_unit_aggs.append(F.max("user_id").alias("_user"))
    per_unit = units.where(F.col(unit).isNotNull()).groupBy(*by, unit).agg(*per_unit_aggs)
    aggs: list[Column] = [F.count("*").alias(unit_count)]
    if count_users:
        aggs.append(F.count("_user" if unit != "user_id" else unit).alias("user_ct"))
    aggs += [F.sum(f"_{s}").cast("bigint").alias(f"{s}_conversion") for s in steps]
    grouped = per_unit.groupBy(*by).agg(*aggs)
    out: list[Column | str] = [*by, unit_count] + (["user_ct"] if count_users else [])
    for s in steps:
        out += [f"{s}_conversion", rate(F.col(f"{s}_conversion"), F.col(unit_count)).alias(f"{s}_rate")]
    return grouped.select(*out)


def flag_totals(rows: DataFrame, by: Sequence[str], flags: dict[str, str]) -> DataFrame:
    """Sums of 0/1 columns over the group's rows (NULL skipped; NULL if all are NULL)."""
    return rows.groupBy(*by).agg(*[F.sum(col).cast("bigint").alias(name) for name, col in flags.items()])


def profile(rows: DataFrame, by: Sequence[str], unit: str, means: dict[str, str], unit_count: str = "user_ct") -> DataFrame:
    """Distinct units and row means (each skipping its own NULLs) per group."""
    aggs = [F.count_distinct(unit).alias(unit_count)]
    aggs += [F.avg(F.col(col).cast("double")).alias(name) for name, col in means.items()]
    return rows.groupBy(*by).agg(*aggs)


ENTITY_STEPS = {"ver": "ver_converted", "ft": "ft_converted", "sub": "sub_converted", "ref": "ref_converted"}


def funnel_by_arm(entities: DataFrame) -> DataFrame:
    """All four steps over exposed entities per arm, arm descending."""
    result = funnel(entities, ["treatment"], "entity_id", list(ENTITY_STEPS), "anonymous_ct", ENTITY_STEPS)
    return result.orderBy(F.desc("treatment"))


def funnel_by_platform(entities: DataFrame) -> DataFrame:
    """All four steps per first platform and arm; platform ascending, arm descending."""
    result = funnel(
        entities, ["client_platform", "treatment"], "entity_id", list(ENTITY_STEPS), "anonymous_ct", ENTITY_STEPS
    )
    return result.orderBy(F.asc("client_platform"), F.desc("treatment"))


def funnel_by_exposure_day(entities: DataFrame) -> DataFrame:
    """All four steps per calendar day of the earliest exposure and arm, day and arm ascending.

    Cohorts by exposure day show novelty effects and days when one arm was
    served differently; entities with an unknown exposure time form the NULL day.
    """
    dated = entities.withColumn("exposure_day", F.to_date("first_exposed_at"))
    result = funnel(dated, ["exposure_day", "treatment"], "entity_id", list(ENTITY_STEPS), "anonymous_ct", ENTITY_STEPS)
    return result.orderBy(F.asc("exposure_day"), F.asc("treatment"))


def funnel_by_auth_provider(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Steps ``ft, ver, sub`` per sign-in provider and arm; anonymous entities have a NULL provider."""
    joined = with_properties(entities, properties.select("user_id", "external_auth_provider"))
    return funnel(
        joined,
        ["external_auth_provider", "treatment"],
        "entity_id",
        ["ft", "ver", "sub"],
        "anonymous_ct",
        ENTITY_STEPS,
        count_users=True,
    )


def refund_rate(entities: DataFrame) -> DataFrame:
    """Refunded share of all exposed entities per arm."""
    return funnel(entities, ["treatment"], "entity_id", ["ref"], "anonymous_ct", ENTITY_STEPS, count_users=True)


USER_STEPS = {"ft": "ft_converted", "sub": "sub_converted"}


def _user_funnel(users: DataFrame, by: Sequence[str]) -> DataFrame:
    return funnel(users, by, "user_id", list(USER_STEPS), "user_ct", USER_STEPS)


def conversion_by_attribution(users: DataFrame) -> DataFrame:
    """Trial and subscription conversion by recorded source, arm and platform; ``ft_rate`` descending."""
    result = _user_funnel(users, ["attribution_source", "treatment", "client_platform"])
    return result.orderBy(F.desc("ft_rate"))


def conversion_by_reported_attribution(users: DataFrame) -> DataFrame:
    """Trial and subscription conversion by self-reported source (not normalised), arm and platform."""
    return _user_funnel(users, ["user_reported_attribution", "treatment", "client_platform"])


def conversion_by_cancellation(users: DataFrame) -> DataFrame:
    """Trial and subscription conversion by cancellation during trial, arm and platform."""
    return _user_funnel(users, ["canceled_during_trial", "treatment", "client_platform"])


def conversion_by_support_ticket(users: DataFrame) -> DataFrame:
    """Trial and subscription conversion by support contact during trial and arm."""
    return _user_funnel(users, ["had_cs_ticket_during_trial", "treatment"])


def trial_totals(users: DataFrame) -> DataFrame:
    """Summed trial and subscription flags per arm and platform."""
    return flag_totals(users, ["treatment", "client_platform"], {"ft_users": "ft_converted", "sub_users": "sub_converted"})


def trial_totals_by_promo(users: DataFrame) -> DataFrame:
    """Summed trial and subscription flags per arm, promo-code use and platform."""
    return flag_totals(
        users,
        ["treatment", "has_promo_code", "client_platform"],
        {"ft_users": "ft_converted", "sub_users": "sub_converted"},
    )


def _valued(users: DataFrame) -> DataFrame:
    return users.where(F.col("ltv").isNotNull())


def ltv_by_arm(users: DataFrame) -> DataFrame:
    """Users with a value and their mean value per arm."""
    return profile(_valued(users), ["treatment"], "user_id", {"mean_ltv": "ltv"})


def ltv_by_platform_arm(users: DataFrame) -> DataFrame:
    """Users with a value and their mean value per platform and arm."""
    return profile(_valued(users), ["client_platform", "treatment"], "user_id", {"mean_ltv": "ltv"})


def ltv_by_platform_billing(users: DataFrame) -> DataFrame:
    """Users with a value and their mean value per platform and billing period (not by arm)."""
    return profile(_valued(users), ["client_platform", "initial_billing_period"], "user_id", {"mean_ltv": "ltv"})


def attribution_crosstab(users: DataFrame) -> DataFrame:
    """Distinct users per (self-reported source, recorded source, arm) that occurs."""
    return profile(users, ["user_reported_attribution", "attribution_source", "treatment"], "user_id", {})


def platform_split(users: DataFrame) -> DataFrame:
    """Rows with a user per first platform (not distinct)."""
    return users.groupBy("client_platform").agg(F.count("user_id").alias("user_rows"))


def engagement_means(users: DataFrame) -> DataFrame:
    """Distinct users, mean value and mean trial engagement per arm and platform."""
    return profile(
        users,
        ["treatment", "client_platform"],
        "user_id",
        {
            "mean_ltv": "ltv",
            "mean_days": "count_days_active_in_first_7_days_of_trial",
            "mean_1day_events": "count_events_in_first_1_day_of_trial",
            "mean_7day_events": "count_events_in_first_7_days_of_trial",
        },
    )


def time_to_convert(
    entities: DataFrame, milestones: DataFrame, accuracy: int = 10000, clocks_from: str = "2000-01-01"
) -> DataFrame:
    """Hours from an entity's earliest exposure to each funnel step, per arm.

    Milestone rows are keyed to entities as the funnel flags are (the user, else
    the browser) and each step takes its earliest time. Returns ``treatment,
    step, clock_ok, n_reached`` (entities with a time for the step), ``n_before_exposure``
    (reached before the earliest exposure, e.g. users verified earlier),
    ``n_timed`` (reached at or after it) and ``mean_hours``, ``median_hours``,
    ``p90_hours`` over those. Durations are continuous, so a group may hold as many
    distinct values as entities: the quantiles are ``percentile_approx``
    sketches (rank error ``1/accuracy``), which combine map-side and keep memory
    per group bounded however many entities share an arm.

    Exposures dated before ``clocks_from`` come from devices whose clock had been reset.
    Their durations of decades would rule the means, so they are reported in rows of their
    own, with ``clock_ok`` false; entities without an exposure time count as true.
    """
    steps = list(FUNNEL_STEPS.items())
    times = milestones.groupBy(entity_key().alias("entity_id")).agg(
        *[F.min(column).alias(name) for name, column in steps]
    )
    joined = entities.select("entity_id", "treatment", "first_exposed_at").join(times, "entity_id")
    clock_ok = F.coalesce(F.col("first_exposed_at") >= F.lit(clocks_from).cast("timestamp_ntz"), F.lit(True))
    long = joined.select(
        "treatment",
        clock_ok.alias("clock_ok"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("step"),
                        F.col(name).isNotNull().alias("reached"),
                        (F.timestamp_diff("MICROSECOND", F.col("first_exposed_at"), F.col(name)) / 3.6e9).alias("hours"),
                    )
                    for name, _ in steps
                ]
            )
        ),
    ).where(F.col("reached"))
    hours = F.col("hours")
    timed = F.when(hours >= 0, hours)
    return long.groupBy("treatment", "step", "clock_ok").agg(
        F.count("*").alias("n_reached"),
        F.count_if(hours < 0).alias("n_before_exposure"),
        F.count(timed).alias("n_timed"),
        F.avg(timed).alias("mean_hours"),
        F.percentile_approx(timed, [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "treatment", "step", "clock_ok", "n_reached", "n_before_exposure", "n_timed", "mean_hours",
        F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"),
    )


# --- Reference SQL (DuckDB dialect) over the raw tables, written row by row -------------


def _funnel_sql(source: str, by: Sequence[str], unit: str, steps: dict[str, str], unit_count: str,
                users: bool = False, order: str = "") -> str:
    keys = ", ".join(by)
    cols = [f"COUNT(DISTINCT {unit}) AS {unit_count}"]
    if users:
        cols.append("COUNT(DISTINCT user_id) AS user_ct")
    for step, flag in steps.items():
        conv = f"COUNT(DISTINCT CASE WHEN {flag} = 1 THEN {unit} END)"
        cols.append(f"{conv} AS {step}_conversion")
        cols.append(f"ROUND({conv}::DOUBLE / NULLIF(COUNT(DISTINCT {unit}), 0), 4) AS {step}_rate")
    sql = f"SELECT {keys}, {', '.join(cols)} FROM {source} GROUP BY {keys}"
    return ANALYSIS_TABLES_SQL + sql + (f" ORDER BY {order}" if order else "")


FUNNEL_BY_ARM_SQL = _funnel_sql("entities", ["treatment"], "entity_id", ENTITY_STEPS, "anonymous_ct",
                                order="treatment DESC")
FUNNEL_BY_PLATFORM_SQL = _funnel_sql("entities", ["client_platform", "treatment"], "entity_id", ENTITY_STEPS,
                                     "anonymous_ct", order="client_platform NULLS FIRST, treatment DESC")
FUNNEL_BY_EXPOSURE_DAY_SQL = _funnel_sql(
    "(SELECT *, CAST(first_exposed_at AS DATE) AS exposure_day FROM entities)", ["exposure_day", "treatment"],
    "entity_id", ENTITY_STEPS, "anonymous_ct", order="exposure_day NULLS FIRST, treatment NULLS FIRST",
)
FUNNEL_BY_AUTH_PROVIDER_SQL = _funnel_sql(
    "(SELECT e.*, p.external_auth_provider FROM entities e LEFT JOIN props p ON e.user_id = p.user_id)",
    ["external_auth_provider", "treatment"], "entity_id",
    {"ft": "ft_converted", "ver": "ver_converted", "sub": "sub_converted"}, "anonymous_ct", users=True)
REFUND_RATE_SQL = _funnel_sql("entities", ["treatment"], "entity_id", {"ref": "ref_converted"}, "anonymous_ct",
                              users=True)
CONVERSION_BY_ATTRIBUTION_SQL = _funnel_sql("users", ["attribution_source", "treatment", "client_platform"],
                                            "user_id", USER_STEPS, "user_ct", order="ft_rate DESC")
CONVERSION_BY_REPORTED_ATTRIBUTION_SQL = _funnel_sql(
    "users", ["user_reported_attribution", "treatment", "client_platform"], "user_id", USER_STEPS, "user_ct")
CONVERSION_BY_CANCELLATION_SQL = _funnel_sql(
    "users", ["canceled_during_trial", "treatment", "client_platform"], "user_id", USER_STEPS, "user_ct")
CONVERSION_BY_SUPPORT_TICKET_SQL = _funnel_sql(
    "users", ["had_cs_ticket_during_trial", "treatment"], "user_id", USER_STEPS, "user_ct")

TRIAL_TOTALS_SQL = ANALYSIS_TABLES_SQL + """
SELECT treatment, client_platform, SUM(ft_converted)::BIGINT AS ft_users, SUM(sub_converted)::BIGINT AS sub_users
FROM users GROUP BY treatment, client_platform
"""
TRIAL_TOTALS_BY_PROMO_SQL = ANALYSIS_TABLES_SQL + """
SELECT treatment, has_promo_code, client_platform,
       SUM(ft_converted)::BIGINT AS ft_users, SUM(sub_converted)::BIGINT AS sub_users
FROM users GROUP BY treatment, has_promo_code, client_platform
"""


def _ltv_profile_sql(by: str) -> str:
    return ANALYSIS_TABLES_SQL + (
        f"SELECT {by}, COUNT(DISTINCT user_id) AS user_ct, AVG(ltv) AS mean_ltv "
        f"FROM users WHERE ltv IS NOT NULL GROUP BY {by}"
    )


LTV_BY_ARM_SQL = _ltv_profile_sql("treatment")
LTV_BY_PLATFORM_ARM_SQL = _ltv_profile_sql("client_platform, treatment")
LTV_BY_PLATFORM_BILLING_SQL = _ltv_profile_sql("client_platform, initial_billing_period")

ATTRIBUTION_CROSSTAB_SQL = ANALYSIS_TABLES_SQL + """
SELECT user_reported_attribution, attribution_source, treatment, COUNT(DISTINCT user_id) AS user_ct
FROM users GROUP BY user_reported_attribution, attribution_source, treatment
"""
PLATFORM_SPLIT_SQL = ANALYSIS_TABLES_SQL + """
SELECT client_platform, COUNT(user_id) AS user_rows FROM users GROUP BY client_platform
"""
ENGAGEMENT_MEANS_SQL = ANALYSIS_TABLES_SQL + """
SELECT treatment, client_platform, COUNT(DISTINCT user_id) AS user_ct, AVG(ltv) AS mean_ltv,
       AVG(count_days_active_in_first_7_days_of_trial) AS mean_days,
       AVG(count_events_in_first_1_day_of_trial) AS mean_1day_events,
       AVG(count_events_in_first_7_days_of_trial) AS mean_7day_events
FROM users GROUP BY treatment, client_platform
"""

# Exact counts and means of the durations; quantiles are checked by rank.
TIME_TO_CONVERT_SQL = ANALYSIS_TABLES_SQL + """
, times AS (
  SELECT COALESCE(user_id, anonymous_id) AS entity_id, MIN(user_verified_at) AS ver,
         MIN(free_trial_started_at) AS ft, MIN(subscription_started_at) AS sub, MIN(subscription_refunded_at) AS ref
  FROM milestones GROUP BY 1
), long AS (
  SELECT e.treatment, s.step, COALESCE(e.first_exposed_at >= TIMESTAMP '2000-01-01', TRUE) AS clock_ok, (epoch_us(s.reached_at) - epoch_us(e.first_exposed_at)) / 3.6e9 AS hours
  FROM entities e JOIN times t ON e.entity_id = t.entity_id,
  LATERAL (VALUES ('ver', t.ver), ('ft', t.ft), ('sub', t.sub), ('ref', t.ref)) AS s(step, reached_at)
  WHERE s.reached_at IS NOT NULL
)
SELECT treatment, step, clock_ok, COUNT(*) AS n_reached, COUNT(*) FILTER (WHERE hours < 0) AS n_before_exposure,
       COUNT(*) FILTER (WHERE hours >= 0) AS n_timed, AVG(hours) FILTER (WHERE hours >= 0) AS mean_hours,
       LIST(hours ORDER BY hours) FILTER (WHERE hours >= 0) AS sorted_hours
FROM long GROUP BY 1, 2, 3
"""
