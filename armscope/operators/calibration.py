"""Whether a scorecard's standard errors and p-values hold when the arms are drawn at random."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.operators.inference import with_tests
from armscope.operators.metrics import BOOLEAN, CONTINUOUS
from armscope.operators.scorecard import overall_units

# What one entity adds to its group: its unit rows, their sums per metric, itself and its user.
_SUMS = ("n_rows", "ver", "ft", "sub", "ltv", "ltv_squared", "n_entities", "n_users")
_METRICS = (
    ("ver_conversion", BOOLEAN, "ver", "ver", "n_entities"),
    ("ft_conversion", BOOLEAN, "ft", "ft", "n_entities"),
    ("sub_conversion", BOOLEAN, "sub", "sub", "n_entities"),
    ("ltv", CONTINUOUS, "ltv", "ltv_squared", "n_users"),
)


def _contributions(units: DataFrame) -> DataFrame:
    """Distinct contributions of entities, with the number of entities (``n_alike``) that share each."""
    ltv = F.coalesce("ltv", F.lit(0.0))
    per_entity = units.groupBy("entity_id").agg(
        F.count("*").cast("double").alias("n_rows"),
        *[F.sum(f"{step}_converted").cast("double").alias(step) for step in ("ver", "ft", "sub")],
        F.sum(ltv).alias("ltv"),
        F.sum(ltv * ltv).alias("ltv_squared"),
        F.lit(1.0).alias("n_entities"),
        F.max(F.col("user_id").isNotNull().cast("double")).alias("n_users"),
    )
    return per_entity.groupBy(*_SUMS).agg(F.count("*").alias("n_alike"))


def _drawn_sums(alike: DataFrame, runs: int, seed: int) -> DataFrame:
    """Per run, the sums of the entities that fall into the first group.

    Of ``n`` entities with the same contribution, a binomial number falls into it; drawing that number
    equals tossing a coin for each. The seed follows from the contribution, so a task that runs again
    draws the same.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((runs, len(_SUMS)))
        for batch in batches:
            for n, key, added in zip(batch["n_alike"], batch["key"], batch[list(_SUMS)].to_numpy()):
                drawn = np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF]).binomial(n, 0.5, runs)
                sums += drawn[:, None] * added
        yield pd.DataFrame(sums, columns=list(_SUMS)).assign(run=np.arange(runs))

    schema = ", ".join(f"{c} double" for c in _SUMS) + ", run long"
    drawn = alike.withColumn("key", F.xxhash64(*_SUMS)).mapInPandas(draw, schema)
    return drawn.groupBy("run").agg(*[F.sum(c).alias(c) for c in _SUMS])


def scorecard_calibration(
    entities: DataFrame, properties: DataFrame, experiment: Experiment = DEFAULT, runs: int = 1000, seed: int = 1
) -> DataFrame:
    """Repeat the overall scorecard ``runs`` times with arms drawn at random: ``metric_name, runs, se_ratio, false_positive_rate``.

    ``runs`` counts the repeats that have a p-value. ``se_ratio`` is the mean standard error over the actual
    spread of the delta (1 is honest, more is too cautious, NULL without spread); ``false_positive_rate`` is
    the share of p-values below 0.05. One row per metric, also without entities.
    """
    arms = entities.where(F.col("treatment").isin(experiment.control, experiment.test))
    alike = _contributions(overall_units(arms, properties)).persist()
    totals = alike.agg(*[F.sum(F.col(c) * F.col("n_alike")).alias(f"all_{c}") for c in _SUMS])
    drawn = entities.sparkSession.range(runs).withColumnRenamed("id", "run").join(_drawn_sums(alike, runs, seed), "run", "left")
    # One row of totals beside one row per run.
    both = drawn.join(F.broadcast(totals.withColumn("one", F.lit(1))), F.lit(1) == F.col("one"), "left")

    def moments(total: str, squares: str, size: str) -> list:
        columns = []
        for side, part in (("ctrl", F.col), ("test", lambda c: F.col(f"all_{c}") - F.col(c))):
            mean = F.try_divide(part(total), part("n_rows"))
            spread = F.try_divide(part(squares), part("n_rows")) - mean * mean
            columns += [
                mean.alias(f"avg_metric_value_{side}"),
                F.sqrt(F.greatest(spread, F.lit(0.0))).alias(f"stddev_metric_value_{side}"),
                F.coalesce(part(size), F.lit(0.0)).cast("bigint").alias(f"num_customers_{side}"),
            ]
        return columns

    rows = both.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric_name"), F.lit(kind).alias("metric_type"), *moments(*sums))
                    for name, kind, *sums in _METRICS
                ]
            )
        )
    )
    tested = with_tests(rows, experiment).where("p_value IS NOT NULL").withColumn(
        "raw_delta", F.col("avg_metric_value_test") - F.col("avg_metric_value_ctrl")
    )
    judged = tested.groupBy("metric_name").agg(
        F.count("*").alias("runs"),
        F.try_divide(F.avg("se"), F.stddev_pop("raw_delta")).alias("se_ratio"),
        F.avg((F.col("p_value") < 0.05).cast("double")).alias("false_positive_rate"),
    )
    every_metric = entities.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m[0]) for m in _METRICS])).alias("metric_name"))
    return every_metric.join(judged, "metric_name", "left").fillna(0, ["runs"])
