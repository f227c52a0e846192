"""Assignment and data-quality checks on the raw inputs and the entity table.

Each check reduces exposures to one row per (group, browser) with a map-side
partial aggregate before any join, so repeated exposures, bots and the placeholder
browser id are collapsed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.functions.distributions import chi_square_upper_p
from armscope.functions.parsing import is_unparseable
from armscope.operators.identity import ANALYSIS_TABLES_SQL, PARSED_LTV_SQL, user_links


def exposure_window(exposures: DataFrame, by: tuple[str, ...] = ("treatment", "client_platform")) -> DataFrame:
    """First and last exposure time per group; NULL groups kept, broken clocks not filtered."""
    return exposures.groupBy(*by).agg(
        F.min("exposed_at").alias("first_exposure"), F.max("exposed_at").alias("last_exposure")
    )


def _exposed_pairs(exposures: DataFrame) -> DataFrame:
    # Distinct (treatment, browser) pairs; NULL treatment is a pair value of its own.
    return exposures.select("treatment", "anonymous_id").distinct()


def id_volume(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """Distinct browsers and users per arm before cleaning: ``treatment, anon_ct, user_ct``.

    Equivalent to distinct counts over ``exposures LEFT JOIN milestones`` on the
    browser id, computed on deduplicated pairs so no row-level join is needed.
    """
    pairs = _exposed_pairs(exposures)
    anon = pairs.groupBy("treatment").agg(F.count("*").alias("anon_ct"))
    users = (
        pairs.join(user_links(milestones), "anonymous_id")
        .select("treatment", "user_id")
        .distinct()
        .groupBy("treatment")
        .agg(F.count("*").alias("user_ct"))
    )
    joined = anon.alias("a").join(users.alias("u"), F.col("a.treatment").eqNullSafe(F.col("u.treatment")), "left")
    return joined.select(
        F.col("a.treatment").alias("treatment"),
        F.col("a.anon_ct").alias("anon_ct"),
        F.coalesce(F.col("u.user_ct"), F.lit(0)).cast("bigint").alias("user_ct"),
    )


def id_volume_approx(exposures: DataFrame, milestones: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``id_volume`` with HyperLogLog++ estimates (relative SD ``rsd``) for monitoring at scale.

    Browser counts need no join at all; user counts come from a join of
    deduplicated pairs, and both finish with mergeable sketches instead of a
    second shuffle of distinct values.
    """
    anon = exposures.groupBy("treatment").agg(
        F.approx_count_distinct("anonymous_id", rsd).cast("double").alias("anon_ct")
    )
    users = (
        _exposed_pairs(exposures)
        .join(user_links(milestones), "anonymous_id")
        .groupBy("treatment")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("user_ct"))
    )
    joined = anon.alias("a").join(users.alias("u"), F.col("a.treatment").eqNullSafe(F.col("u.treatment")), "left")
    return joined.select(
        F.col("a.treatment").alias("treatment"),
        F.col("a.anon_ct").alias("anon_ct"),
        F.coalesce(F.col("u.user_ct"), F.lit(0.0)).alias("user_ct"),
    )


def join_fanout(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per arm, distinct browsers against rows of ``exposures LEFT JOIN milestones`` with a user.

    Row multiplicities are carried as counts on both sides (exposure rows per arm
    and browser, signed-in milestone rows per browser) so the fan-out is exact
    without materialising the joined rows.
    """
    exposed = exposures.groupBy("treatment", "anonymous_id").agg(F.count("*").alias("n_exposures"))
    signed_in = (
        milestones.where(F.col("user_id").isNotNull())
        .groupBy("anonymous_id")
        .agg(F.count("*").alias("n_user_rows"))
    )
    joined = exposed.join(signed_in, "anonymous_id", "left")
    return joined.groupBy("treatment").agg(
        F.count("*").alias("anon_ct"),
        F.coalesce(F.sum(F.col("n_exposures") * F.col("n_user_rows")), F.lit(0)).cast("bigint").alias("user_rows"),
    )


def _exposed_users(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    # (treatment, browser, user) of exposures joined to signed-in milestone rows.
    return _exposed_pairs(exposures).join(user_links(milestones), "anonymous_id")


def multi_id_users(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """One row: users exposed under two or more distinct browser ids (any arm)."""
    browsers = exposures.select("anonymous_id").distinct().join(user_links(milestones), "anonymous_id")
    per_user = browsers.groupBy("user_id").agg(F.count_distinct("anonymous_id").alias("n_ids"))
    return per_user.agg(F.count(F.when(F.col("n_ids") >= 2, 1)).alias("multi_id_user_ct"))


def contamination(exposures: DataFrame, milestones: DataFrame) -> DataFrame:
    """Users seen in one arm (``clean``) against several arms (``cross_contam``), all arms counted."""
    per_user = _exposed_users(exposures, milestones).groupBy("user_id").agg(
        F.count_distinct("treatment").alias("n_arms")
    )
    jump = F.when(F.col("n_arms") > 1, "cross_contam").otherwise("clean")
    return per_user.groupBy(jump.alias("variant_jump")).agg(F.count("*").alias("user_ct"))


class DuplicateEntityRows(RuntimeError):
    """A user owns more than one row of the entity table."""


def key_multiplicity(entities: DataFrame, key: str = "user_id", on_duplicate: str = "fail") -> DataFrame:
    """Rows per ``key`` value, largest first; all NULL keys form one group.

    With ``on_duplicate="fail"`` the job that evaluates the result fails if a
    non-NULL key has more than one row (checked inside the same aggregation, no
    extra pass); with ``"report"`` the counts are only returned.
    """
    if on_duplicate not in ("fail", "report"):
        raise ValueError("on_duplicate must be 'fail' or 'report'")
    counts = entities.groupBy(key).agg(F.count("*").alias("n_rows"))
    if on_duplicate == "fail":
        duplicated = F.col(key).isNotNull() & (F.col("n_rows") > 1)
        message = F.concat(F.lit(f"{key} "), F.col(key), F.lit(" has more than one entity row"))
        counts = counts.withColumn("n_rows", F.when(duplicated, F.raise_error(message)).otherwise(F.col("n_rows")))
    # Most keys have one row; sorting by the key too spreads them over the partitions.
    return counts.orderBy(F.desc("n_rows"), key)


def utm_reach(exposures: DataFrame) -> DataFrame:
    """Distinct browsers per exact campaign source (NULL is a group)."""
    return exposures.groupBy("utm_source").agg(F.count_distinct("anonymous_id").alias("anon_ct"))


def utm_reach_approx(exposures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``utm_reach`` estimated with HyperLogLog++ sketches of relative SD ``rsd``."""
    return exposures.groupBy("utm_source").agg(
        F.approx_count_distinct("anonymous_id", rsd).cast("double").alias("anon_ct")
    )


def exposure_daily(exposures: DataFrame) -> DataFrame:
    """Exposure volume per arm and calendar day, to see that assignment stayed balanced over the run.

    Returns ``treatment, exposure_day, exposure_rows, anon_ct`` (distinct browsers
    exposed that day), ``new_anon_ct`` (browsers whose first exposure in the arm
    fell on that day) and ``cumulative_anon_ct`` (distinct browsers of the arm up
    to and including the day). Rows without an exposure time have a NULL day,
    which comes last in the running total; browsers never seen with a time are new there.
    A NULL arm is a group of its own. Browser-days are collapsed map-side before
    any shuffle, so a browser id holding many exposures costs one row per day,
    and the first-day window then sees at most one row per day for any browser.
    """
    browser_days = exposures.groupBy(
        "treatment", "anonymous_id", F.to_date("exposed_at").alias("exposure_day")
    ).agg(F.count("*").alias("n"))
    # A browser's first day in its arm, found on its few browser-day rows: one scan, no join.
    browser = Window.partitionBy("treatment", "anonymous_id")
    marked = browser_days.withColumn(
        "is_new", F.col("exposure_day").eqNullSafe(F.min("exposure_day").over(browser)).cast("int")
    )
    daily = marked.groupBy("treatment", "exposure_day").agg(
        F.sum("n").cast("bigint").alias("exposure_rows"),
        F.count("*").alias("anon_ct"),
        F.sum("is_new").cast("bigint").alias("new_anon_ct"),
    )
    # One row per arm and day: the running total runs over a few hundred rows per arm.
    running = Window.partitionBy("treatment").orderBy(F.asc_nulls_last("exposure_day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.withColumn("cumulative_anon_ct", F.sum("new_anon_ct").over(running).cast("bigint"))


def ltv_quarantine(raw_properties: DataFrame, first: DataFrame) -> DataFrame:
    """Lifetime-value texts that do not parse as a number, per first arm of their user.

    ``raw_properties`` holds ``ltv`` as exported text and ``first`` one row per
    identity (``id, first_treatment``). Returns ``treatment`` (NULL for users
    never exposed, or rows without a user id), ``ltv_text``, ``n_rows`` and
    ``n_users``. Rows without a user id skip the join, so they never pile up in
    the single partition of the NULL join key.
    """
    bad = raw_properties.where(is_unparseable("ltv")).select("user_id", F.col("ltv").alias("ltv_text"))
    keyed = bad.where(F.col("user_id").isNotNull())
    arms = keyed.join(
        first.select(F.col("id").alias("user_id"), F.col("first_treatment").alias("treatment")), "user_id", "left"
    )
    unkeyed = bad.where(F.col("user_id").isNull()).select("user_id", F.lit(None).cast("string").alias("treatment"), "ltv_text")
    rows = arms.select("user_id", "treatment", "ltv_text").unionByName(unkeyed)
    per_user = rows.groupBy("treatment", "ltv_text", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("treatment", "ltv_text").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("user_id").alias("n_users")
    )


def sample_ratio_check(
    entities: DataFrame,
    arms: tuple[str, str] = ("ca", "va"),
    planned_test_share: float = 0.5,
    by: str = "client_platform",
    alpha: float = 0.001,
) -> DataFrame:
    """Chi-square test of entities per arm against the planned split, overall and per segment.

    A sample-ratio mismatch means assignment or logging is broken, so every
    scorecard on the same entities is suspect. Entities of the two compared arms
    are counted once per segment with a map-side partial aggregate (a handful
    of rows leave each task), and the overall row comes from the same
    aggregation, so the entity table is built once. Returns ``segment`` (NULL for the
    overall row, ``'(null)'`` for entities without a segment value), ``n_control``,
    ``n_test``, ``test_share``, ``expected_test_share``, ``chi_square``,
    ``p_value`` and ``mismatch`` (``p_value < alpha``).
    """
    if not 0.0 < planned_test_share < 1.0:
        raise ValueError("planned share of the test arm must lie strictly between 0 and 1")
    control, test = arms
    # rollup adds the overall row (segment NULL) in the same aggregation; entities
    # without a segment value are labelled first, so the two NULLs never meet.
    counts = (
        entities.where(F.col("treatment").isin(control, test))
        .withColumn("segment", F.coalesce(F.col(by).cast("string"), F.lit("(null)")))
        .rollup("segment")
        .agg(
            F.count_if(F.col("treatment") == control).alias("n_control"),
            F.count_if(F.col("treatment") == test).alias("n_test"),
        )
        .where((F.col("n_control") + F.col("n_test")) > 0)
    )
    n = (F.col("n_control") + F.col("n_test")).cast("double")
    expected_test = n * planned_test_share
    expected_control = n * (1.0 - planned_test_share)
    chi = (F.col("n_test") - expected_test) ** 2 / expected_test + (
        F.col("n_control") - expected_control
    ) ** 2 / expected_control
    return (
        counts.withColumn("chi_square", F.when(n > 0, chi))
        .select(
            "segment",
            F.col("n_control").cast("bigint").alias("n_control"),
            F.col("n_test").cast("bigint").alias("n_test"),
            (F.col("n_test") / n).alias("test_share"),
            F.lit(planned_test_share).alias("expected_test_share"),
            "chi_square",
            chi_square_upper_p(F.col("chi_square"), F.lit(1.0)).alias("p_value"),
        )
        .withColumn("mismatch", F.col("p_value") < alpha)
    )


def covariate_balance(
    entities: DataFrame,
    attributes: tuple[str, ...] = ("client_platform", "utm_source"),
    arms: tuple[str, str] = ("ca", "va"),
    alpha: float = 0.001,
) -> DataFrame:
    """Chi-square test of independence between arm and each pre-exposure attribute.

    Assignment should not depend on platform or campaign: the attribute's value
    counts per arm form a ``values x 2`` table whose Pearson statistic has
    ``values - 1`` degrees of freedom. Missing values form a ``'(null)'`` value.
    Returns ``attribute, n_values, n_control, n_test, chi_square, dof, p_value``
    and ``imbalanced`` (``p_value < alpha``). Cells are never merged, so rare
    values with small expected counts make the approximation rough for that
    attribute; read them together with the per-value counts.

    The attributes are unpivoted with ``inline`` and counted in one aggregation
    with map-side partial counts; everything after works on one row per value.
    """
    control, test = arms
    stacked = entities.where(F.col("treatment").isin(control, test)).select(
        "treatment",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("attribute"),
                        F.coalesce(F.col(a).cast("string"), F.lit("(null)")).alias("value"),
                    )
                    for a in attributes
                ]
            )
        ),
    )
    cells = stacked.groupBy("attribute", "value").agg(
        F.count_if(F.col("treatment") == control).alias("c"),
        F.count_if(F.col("treatment") == test).alias("t"),
    )
    whole = Window.partitionBy("attribute")
    margins = cells.select(
        "attribute",
        "c",
        "t",
        F.sum("c").over(whole).alias("n_c"),
        F.sum("t").over(whole).alias("n_t"),
    )
    n = F.col("n_c") + F.col("n_t")
    row = F.col("c") + F.col("t")
    # An arm absent from the attribute leaves expected counts of 0: the statistic is then undefined.
    exp_c = F.try_divide((row * F.col("n_c")).cast("double"), n.cast("double"))
    exp_t = F.try_divide((row * F.col("n_t")).cast("double"), n.cast("double"))
    contribution = F.try_divide((F.col("c") - exp_c) ** 2, exp_c) + F.try_divide((F.col("t") - exp_t) ** 2, exp_t)
    summed = margins.groupBy("attribute").agg(
        F.count("*").alias("n_values"),
        F.first("n_c").cast("bigint").alias("n_control"),
        F.first("n_t").cast("bigint").alias("n_test"),
        F.sum(contribution).alias("_chi"),
    )
    both_arms = (F.col("n_control") > 0) & (F.col("n_test") > 0) & (F.col("n_values") > 1)
    dof = (F.col("n_values") - 1).cast("double")
    return summed.select(
        "attribute",
        "n_values",
        "n_control",
        "n_test",
        F.when(both_arms, F.col("_chi")).alias("chi_square"),
        dof.alias("dof"),
    ).withColumn("p_value", chi_square_upper_p(F.col("chi_square"), F.col("dof"))).withColumn(
        "imbalanced", F.col("p_value") < alpha
    )


# --- Reference SQL (DuckDB dialect) over the raw tables, written row by row -------------
EXPOSURE_WINDOW_SQL = """
SELECT treatment, client_platform, MIN(exposed_at) AS first_exposure, MAX(exposed_at) AS last_exposure
FROM exposures GROUP BY treatment, client_platform
"""

ID_VOLUME_SQL = """
SELECT e.treatment, COUNT(DISTINCT e.anonymous_id) AS anon_ct, COUNT(DISTINCT m.user_id) AS user_ct
FROM exposures e LEFT JOIN milestones m ON e.anonymous_id = m.anonymous_id
GROUP BY e.treatment
"""

JOIN_FANOUT_SQL = """
SELECT e.treatment, COUNT(DISTINCT e.anonymous_id) AS anon_ct, COUNT(m.user_id) AS user_rows
FROM exposures e LEFT JOIN milestones m ON e.anonymous_id = m.anonymous_id
GROUP BY e.treatment
"""

MULTI_ID_USERS_SQL = """
SELECT COUNT(*) AS multi_id_user_ct FROM (
  SELECT m.user_id FROM exposures e JOIN milestones m ON e.anonymous_id = m.anonymous_id
  WHERE m.user_id IS NOT NULL
  GROUP BY m.user_id HAVING COUNT(DISTINCT e.anonymous_id) >= 2
)
"""

CONTAMINATION_SQL = """
SELECT variant_jump, COUNT(*) AS user_ct FROM (
  SELECT m.user_id,
         CASE WHEN COUNT(DISTINCT e.treatment) > 1 THEN 'cross_contam' ELSE 'clean' END AS variant_jump
  FROM exposures e JOIN milestones m ON e.anonymous_id = m.anonymous_id
  WHERE m.user_id IS NOT NULL
  GROUP BY m.user_id
) GROUP BY variant_jump
"""

KEY_MULTIPLICITY_SQL = ANALYSIS_TABLES_SQL + """
SELECT user_id, COUNT(*) AS n_rows FROM entities GROUP BY user_id ORDER BY n_rows DESC
"""

UTM_REACH_SQL = """
SELECT utm_source, COUNT(DISTINCT anonymous_id) AS anon_ct FROM exposures GROUP BY utm_source
"""

EXPOSURE_DAILY_SQL = """
WITH daily AS (
  SELECT treatment, CAST(exposed_at AS DATE) AS exposure_day, COUNT(*) AS exposure_rows,
         COUNT(DISTINCT anonymous_id) AS anon_ct
  FROM exposures GROUP BY 1, 2
), firsts AS (
  SELECT treatment, exposure_day, COUNT(*) AS new_anon_ct FROM (
    SELECT treatment, anonymous_id, MIN(CAST(exposed_at AS DATE)) AS exposure_day
    FROM exposures GROUP BY 1, 2
  ) GROUP BY 1, 2
)
SELECT d.treatment, d.exposure_day, d.exposure_rows, d.anon_ct, COALESCE(f.new_anon_ct, 0) AS new_anon_ct,
       SUM(COALESCE(f.new_anon_ct, 0)) OVER (PARTITION BY d.treatment ORDER BY d.exposure_day NULLS LAST
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_anon_ct
FROM daily d LEFT JOIN firsts f ON d.treatment IS NOT DISTINCT FROM f.treatment AND d.exposure_day IS NOT DISTINCT FROM f.exposure_day
"""

SAMPLE_RATIO_COUNTS_SQL = ANALYSIS_TABLES_SQL + """
, seg AS (
  SELECT COALESCE(CAST(client_platform AS VARCHAR), '(null)') AS segment,
         COUNT(*) FILTER (WHERE treatment = 'ca') AS n_control,
         COUNT(*) FILTER (WHERE treatment = 'va') AS n_test
  FROM entities WHERE treatment IN ('ca', 'va') GROUP BY 1
)
SELECT segment, n_control, n_test FROM seg
UNION ALL
SELECT NULL, SUM(n_control), SUM(n_test) FROM seg HAVING COUNT(*) > 0
"""

LTV_QUARANTINE_SQL = ANALYSIS_TABLES_SQL + f"""
, bad AS (
  SELECT user_id, ltv AS ltv_text FROM user_properties WHERE ltv IS NOT NULL AND ({PARSED_LTV_SQL}) IS NULL
)
SELECT fe.first_treatment AS treatment, b.ltv_text, COUNT(*) AS n_rows, COUNT(DISTINCT b.user_id) AS n_users
FROM bad b LEFT JOIN first_exp fe ON b.user_id = fe.id
GROUP BY 1, 2
"""

# Pearson statistic of each attribute's value-by-arm table over sourced entities.
COVARIATE_BALANCE_COUNTS_SQL = ANALYSIS_TABLES_SQL + """
, sourced AS (
  SELECT treatment, client_platform, utm_source FROM (
    SELECT treatment, client_platform, utm_source,
           ROW_NUMBER() OVER (PARTITION BY COALESCE(user_id, anonymous_id)
                              ORDER BY exposed_at NULLS FIRST, anonymous_id NULLS FIRST, treatment NULLS FIRST,
                                       client_platform NULLS FIRST, utm_source NULLS FIRST) AS rn
    FROM stitched
  ) WHERE rn = 1
), cells AS (
  SELECT attribute, value, COUNT(*) FILTER (WHERE treatment = 'ca') AS c, COUNT(*) FILTER (WHERE treatment = 'va') AS t
  FROM (
    SELECT treatment, 'client_platform' AS attribute, COALESCE(client_platform, '(null)') AS value FROM sourced
    UNION ALL
    SELECT treatment, 'utm_source', COALESCE(utm_source, '(null)') FROM sourced
  ) WHERE treatment IN ('ca', 'va') GROUP BY 1, 2
), margins AS (
  SELECT *, SUM(c) OVER (PARTITION BY attribute) AS n_c, SUM(t) OVER (PARTITION BY attribute) AS n_t FROM cells
)
SELECT attribute, COUNT(*) AS n_values, MIN(n_c) AS n_control, MIN(n_t) AS n_test,
       SUM(power(c - (c + t) * n_c / (n_c + n_t), 2) / ((c + t) * n_c / (n_c + n_t))
         + power(t - (c + t) * n_t / (n_c + n_t), 2) / ((c + t) * n_t / (n_c + n_t))) AS chi_square,
       COUNT(*) - 1 AS dof
FROM margins GROUP BY 1
"""
