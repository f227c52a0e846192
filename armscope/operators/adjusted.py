"""Effects of the test arm with platform and campaign accounted for, by least squares."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.experiment import DEFAULT, Experiment
from armscope.functions.distributions import normal_quantile
from armscope.operators.metrics import CONTINUOUS, Metric
from armscope.operators.scorecard import CONVERSION_METRICS
from armscope.plans.storage import stage

METRICS = (*CONVERSION_METRICS, Metric("ltv", CONTINUOUS, "ltv"))
_RESULT = (
    "metric_name string, num_customers_ctrl bigint, num_customers_test bigint, raw_delta double, adjusted_delta double, "
    "std_error double, p_value double, ci_lower double, ci_upper double"
)


def with_mean_ltv(entities: DataFrame, properties: DataFrame) -> DataFrame:
    """Entities with the mean lifetime value of their user's properties rows; no row and no value count as 0."""
    means = properties.groupBy(F.col("user_id").alias("of_user")).agg(F.avg(F.coalesce("ltv", F.lit(0.0))).alias("ltv"))
    # Joined on entity_id, which is the user_id where there is one, so anonymous entities don't share one NULL key.
    joined = entities.join(means, (F.col("entity_id") == F.col("of_user")) & F.col("user_id").isNotNull(), "left")
    return joined.select(*entities.columns, F.coalesce("ltv", F.lit(0.0)).alias("ltv"))


def adjusted_scorecard(
    units: DataFrame, metrics: Sequence[Metric] = METRICS, few: str = "client_platform", many: str = "utm_source", experiment: Experiment = DEFAULT
) -> DataFrame:
    """Difference of the arms per metric, raw and with the columns ``few`` and ``many`` accounted for.

    Each metric is fitted by an intercept, the effect of the test arm and a constant for every value of
    both columns, NULL included. ``std_error`` is robust against unequal variances (HC0). Where the arms
    never meet within a value, the effect isn't determined and is NULL.

    Units are added up once per arm and pair of values. The constants of ``many``, a column of any number
    of values, are eliminated source by source on the executors. What is left to solve here has one
    row for each value of ``few``.
    """
    arms = units.where(F.col("treatment").isin(*experiment.arms))
    outcomes = [m.value_column().cast("double").alias(f"y{k}") for k, m in enumerate(metrics)]
    is_test = (F.col("treatment") == experiment.test).cast("int").alias("arm")
    sums = [F.struct(F.sum(f"y{k}").alias("y"), F.sum(F.col(f"y{k}") * F.col(f"y{k}")).alias("yy")) for k in range(len(metrics))]
    cells = stage(arms.select(few, many, is_test, *outcomes).groupBy(few, many, "arm").agg(F.count("*").alias("n"), F.array(*sums).alias("sums")))
    values = [r[0] for r in cells.select(few).distinct().collect()]
    code = F.coalesce(*[F.when(F.col(few).eqNullSafe(F.lit(v)), k) for k, v in enumerate(values)], F.lit(0))
    cell = F.struct(code.alias("value"), "arm", F.col("n").cast("double").alias("n"), F.col("sums.y").alias("y"), F.col("sums.yy").alias("yy"))
    # At most two entries for each value of ``few``.
    groups = cells.groupBy(many).agg(F.collect_list(cell).alias("cells")).select("cells")
    size = len(values)

    def gathered(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Units, sums and squares by group, value of ``few`` and arm (and metric)."""
        n, y, yy = np.zeros((len(frame), size, 2)), np.zeros((len(frame), size, 2, len(metrics))), np.zeros((len(frame), size, 2, len(metrics)))
        for k, entries in enumerate(frame["cells"]):
            for e in entries:
                at = (k, e["value"], e["arm"])
                n[at], y[at], yy[at] = e["n"], e["y"], e["yy"]
        return n, y, yy

    def total(make) -> np.ndarray:
        """Sum over all groups of the matrix that ``make`` gives for some of them."""

        def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = [np.asarray(make(*gathered(frame)), float) for frame in frames if len(frame)]
            if found:
                flat = sum(found).ravel()
                yield pd.DataFrame({"place": range(len(flat)), "value": flat})

        rows = groups.mapInPandas(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
        return np.array([r["value"] for r in sorted(rows)])

    def moments(n, y, _yy):
        """Products of arm, values of ``few`` and outcomes within groups; then sizes and sums by arm."""
        per_group = n.sum((1, 2))
        x = np.concatenate([n[:, :, 1].sum(1)[:, None], n.sum(2), y.sum((1, 2))], 1)
        products = -(x / per_group[:, None]).T @ x
        by_value, inside = n.sum((0, 2)), slice(1, size + 1)
        products[0, 0] += n[:, :, 1].sum()
        products[inside, inside] += np.diag(by_value)
        products[0, inside] += n[:, :, 1].sum(0)
        products[inside, 0] += n[:, :, 1].sum(0)
        products[0, size + 1 :] += y[:, :, 1].sum((0, 1))
        products[inside, size + 1 :] += y.sum((0, 2))
        return np.concatenate([products.ravel(), n.sum((0, 1)), y.sum((0, 1)).ravel()])

    width = size + 1 + len(metrics)
    found = total(moments) if values else np.zeros(width * width + 2 + 2 * len(metrics))
    products, counts, sums_by_arm = found[: width * width].reshape(width, width), found[width * width :][:2], found[width * width + 2 :].reshape(2, -1)
    inside = slice(1, size + 1)
    inverse = np.linalg.pinv(products[inside, inside], rcond=1e-12, hermitian=True)
    arm_by_value = inverse @ products[inside, 0]
    left = products[0, 0] - products[0, inside] @ arm_by_value
    determined = left > 1e-9 * max(counts.min(), 1)
    effects, errors = np.zeros(len(metrics)), np.zeros(len(metrics))
    if determined:
        effects = (products[0, size + 1 :] - arm_by_value @ products[inside, size + 1 :]) / left
        constants = inverse @ (products[inside, size + 1 :] - np.outer(products[inside, 0], effects))

        def squares(n, y, yy):
            """Squared residuals of the fit, weighted by those of the arm."""
            per_group = n.sum((1, 2))
            arm = np.array([0.0, 1.0])
            expected_arm = (n[:, :, 1].sum(1) - n.sum(2) @ arm_by_value) / per_group
            rest = arm - expected_arm[:, None, None] - arm_by_value[:, None]
            level = (y.sum((1, 2)) - np.outer(n[:, :, 1].sum(1), effects) - n.sum(2) @ constants) / per_group[:, None]
            fit = level[:, None, None] + constants[:, None] + np.outer(arm, effects)
            return (rest[..., None] ** 2 * (yy - 2 * fit * y + fit**2 * n[..., None])).sum((0, 1, 2))

        errors = np.sqrt(np.maximum(total(squares), 0)) / left
    reach = normal_quantile((1 + experiment.confidence) / 2)
    rows = []
    for k, metric in enumerate(metrics):
        raw = float(sums_by_arm[1, k] / counts[1] - sums_by_arm[0, k] / counts[0]) if counts.all() else None
        effect, error = (float(effects[k]), float(errors[k])) if determined else (None, None)
        tested = (math.erfc(abs(effect / error) / math.sqrt(2)), effect - reach * error, effect + reach * error) if error else (None, None, None)
        rows.append((metric.name, int(counts[0]), int(counts[1]), raw, effect, error, *tested))
    return units.sparkSession.createDataFrame(rows, _RESULT)
