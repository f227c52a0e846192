"""Visits: runs of exposures of one browser without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A visit ends when this much time passes without an exposure.
PAUSE = "INTERVAL '30' MINUTE"

VISITS_SQL = """
WITH dated AS (
    SELECT DISTINCT anonymous_id, treatment, client_platform, exposed_at, utm_source
    FROM exposures WHERE exposed_at IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN exposed_at < lag(exposed_at) OVER (PARTITION BY anonymous_id ORDER BY exposed_at) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
    FROM dated
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY anonymous_id ORDER BY exposed_at RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT anonymous_id, min(exposed_at) AS visit_start, max(exposed_at) AS visit_end, count(*) AS n_exposures,
       count(DISTINCT treatment) AS n_arms,
       first(utm_source ORDER BY exposed_at, utm_source) FILTER (WHERE utm_source IS NOT NULL) AS utm_source
FROM numbered GROUP BY anonymous_id, visit
"""


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Number the runs in which each row starts less than :data:`PAUSE` after the one before ended."""
    in_order = Window.partitionBy(*keys).orderBy(start)
    follows: Column = F.col(start) < F.lag(end).over(in_order) + F.expr(PAUSE)
    return rows.withColumn("begins", F.when(follows, 0).otherwise(1)).withColumn("run", F.sum("begins").over(in_order))


def day_parts(exposures: DataFrame) -> DataFrame:
    """Visits as far as each ``day`` shows them, from distinct exposures with a time.

    Days are sorted on their own, so that a browser with very many exposures isn't one task's work.
    """
    runs = _numbered(exposures, ["anonymous_id", "day"], "exposed_at", "exposed_at")
    return runs.groupBy("anonymous_id", "day", "run").agg(
        F.min("exposed_at").alias("visit_start"),
        F.max("exposed_at").alias("visit_end"),
        F.count("*").alias("n_exposures"),
        F.collect_set("treatment").alias("arms"),
        F.min(F.when(F.col("utm_source").isNotNull(), F.struct("exposed_at", "utm_source"))).alias("source"),
    ).drop("run")


def joined_parts(parts: DataFrame) -> DataFrame:
    """Whole visits, with parts joined that go on past midnight."""
    runs = _numbered(parts, ["anonymous_id"], "visit_start", "visit_end")
    return runs.groupBy("anonymous_id", "run").agg(
        F.min("visit_start").alias("visit_start"),
        F.max("visit_end").alias("visit_end"),
        F.sum("n_exposures").alias("n_exposures"),
        F.size(F.array_distinct(F.flatten(F.collect_list("arms")))).cast("bigint").alias("n_arms"),
        F.min("source")["utm_source"].alias("utm_source"),
    ).drop("run")
