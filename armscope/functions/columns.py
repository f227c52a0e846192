"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_key(user_id: str = "user_id", anonymous_id: str = "anonymous_id") -> Column:
    """The experimental unit: the signed-in user if known, else the browser id."""
    return F.coalesce(F.col(user_id), F.col(anonymous_id))


def reached(timestamp: str) -> Column:
    """1 if the milestone timestamp is present, else 0."""
    return F.col(timestamp).isNotNull().cast("int")


def rate(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """``numerator / denominator`` rounded half away from zero; NULL for a zero denominator."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), digits)


def any_flag(flag: str) -> Column:
    """1 if any row of the group has ``flag = 1``; NULL flags count as 0."""
    return F.max(F.when(F.col(flag) == 1, 1).otherwise(0))
