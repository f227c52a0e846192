"""Merging batches of user-property snapshots into one current row per user.

Snapshots carry no ordering column, so the surviving row of a user is chosen by
a rule that does not depend on arrival order: the largest row in column order.
The merge is ``max`` over the union of everything seen, so applying a batch
twice, or batches in another order, gives the same table. Users seen with
differing rows are recorded in a conflicts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from armscope.plans.storage import KeyedTable
from armscope.sources import schemas

_CURRENT = "current"
_CONFLICTS = "conflicts"


def _current_rows(rows: DataFrame) -> DataFrame:
    values = [c for c in rows.columns if c != "user_id"]
    return rows.groupBy("user_id").agg(F.max(F.struct(*values)).alias("row")).select("user_id", "row.*")


def _tables(spark: SparkSession, target: str) -> tuple[KeyedTable, KeyedTable]:
    return KeyedTable(spark, f"{target}/{_CURRENT}", "user_id"), KeyedTable(spark, f"{target}/{_CONFLICTS}", "user_id")


def merge_user_properties(spark: SparkSession, batch: DataFrame, target: str, version: int) -> None:
    """Merge ``batch`` (parsed properties rows) into the table at ``target`` as ``version``.

    Only the batch's users are stored anew. They are read as of the versions
    below ``version``, so a replayed batch is merged exactly once.
    """
    current, conflicts = _tables(spark, target)
    known = current.of(batch, batch.schema, version)
    values = F.struct(*[c for c in batch.columns if c != "user_id"])
    differing = known.unionByName(batch).groupBy("user_id").agg(F.count_distinct(values).alias("n")).where("n > 1")
    conflicts.merge(differing.select("user_id"), DataFrame.distinct, version)
    current.merge(batch, _current_rows, version)


def current_user_properties(spark: SparkSession, target: str) -> DataFrame:
    """The latest merged table, one row per user."""
    return _tables(spark, target)[0].read(schemas.USER_PROPERTIES)


def conflicting_users(spark: SparkSession, target: str) -> DataFrame:
    """Users whose snapshots differed in any merged batch."""
    return _tables(spark, target)[1].read(StructType([schemas.USER_PROPERTIES["user_id"]]))
