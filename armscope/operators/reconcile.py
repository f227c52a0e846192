"""Two exports of user properties compared, column by column and user by user."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.plans.storage import stage
from armscope.sources.schemas import USER_PROPERTIES

#: The compared columns.
PROPERTIES = USER_PROPERTIES.names[1:]
EQUAL, ONLY_SNAPSHOTS, ONLY_PROPERTIES, DIFFERENT = "equal", "only_snapshots", "only_properties", "different"


@dataclass(frozen=True)
class Reconciliation:
    """Counts per property, the values that differ, and the users that one export lacks."""

    summary: DataFrame
    differences: DataFrame
    missing_users: DataFrame


def current_properties(snapshots: DataFrame) -> DataFrame:
    """``user_id, current``: each user's properties as of the latest dated snapshot.

    Of differing snapshots at that time the greatest in column order counts (NULL lowest), as in the dated history.
    """
    latest = F.max(F.struct("snapshot_at", F.struct(*PROPERTIES).alias("current"))).alias("latest")
    return snapshots.where(F.col("snapshot_at").isNotNull()).groupBy("user_id").agg(latest).select("user_id", "latest.current")


def judge_users(both: DataFrame) -> DataFrame:
    """One row per user: whether each export has them, and how each property compares.

    A user listed in several rows agrees if any row has the current value.
    """
    verdicts = []
    for name in PROPERTIES:
        listed, current = F.col(f"listed.{name}"), F.col(f"current.{name}")
        verdict = (
            F.when(F.max(listed.eqNullSafe(current)), EQUAL)
            .when(~F.max(listed.isNotNull()), ONLY_SNAPSHOTS)
            .when(F.max(current.isNull()), ONLY_PROPERTIES)
            .otherwise(DIFFERENT)
        )
        verdicts.append(verdict.alias(name))
    found = [F.coalesce(F.max(side), F.lit(False)).alias(side) for side in ("in_properties", "in_snapshots")]
    return both.groupBy("user_id").agg(*found, *verdicts)


def count_verdicts(users: DataFrame) -> DataFrame:
    """One row per property, also without users; all counts come from one pass over the users."""
    shared = F.col("in_properties") & F.col("in_snapshots")
    rows = [
        F.struct(
            F.lit(name).alias("property"),
            F.count_if(shared).alias("n_users"),
            *[F.count_if(shared & (F.col(name) == verdict)).alias(f"n_{verdict}") for verdict in (EQUAL, ONLY_SNAPSHOTS, ONLY_PROPERTIES, DIFFERENT)],
            F.count_if(~F.col("in_snapshots")).alias("users_only_properties"),
            F.count_if(~F.col("in_properties")).alias("users_only_snapshots"),
        )
        for name in PROPERTIES
    ]
    return users.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def reconcile_properties(properties: DataFrame, snapshots: DataFrame) -> Reconciliation:
    """Compare ``properties`` (several rows a user are possible) with every user's current state in ``snapshots``.

    Values compare exactly, and NULL equals NULL; repeated rows and row order change nothing. ``differences`` has
    one row per user, property and distinct listed value where no row agrees, with both values as text.
    """
    listed = properties.select("user_id", F.struct(*PROPERTIES).alias("listed"), F.lit(True).alias("in_properties"))
    current = stage(current_properties(snapshots)).withColumn("in_snapshots", F.lit(True))
    both = listed.join(current, "user_id", "full")
    users = stage(judge_users(both))

    shared = users.where("in_properties AND in_snapshots").drop("in_properties", "in_snapshots")
    differing = shared.where(F.greatest(*[F.col(name) != EQUAL for name in PROPERTIES]))
    values = [
        F.struct(
            F.lit(name).alias("property"),
            F.col(name).alias("verdict"),
            F.col(f"listed.{name}").cast("string").alias("in_properties"),
            F.col(f"current.{name}").cast("string").alias("in_snapshots"),
        )
        for name in PROPERTIES
    ]
    rows = listed.drop("in_properties").join(differing, "user_id").join(current.drop("in_snapshots"), "user_id")
    differences = rows.select("user_id", F.inline(F.array(*values))).where(F.col("verdict") != EQUAL).distinct()
    missing = users.where("NOT (in_properties AND in_snapshots)")
    lacks = F.when(F.col("in_properties"), "property_snapshots").otherwise("user_properties")
    return Reconciliation(count_verdicts(users), differences, missing.select("user_id", lacks.alias("missing_from")))
