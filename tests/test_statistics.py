"""Known answers for the tests, intervals, detectable effects, FDR control and gating."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from armscope.operators import inference

COMPARISON_SCHEMA = (
    "metric_name string, metric_type string, avg_metric_value_ctrl double, avg_metric_value_test double, "
    "stddev_metric_value_ctrl double, stddev_metric_value_test double, num_customers_ctrl bigint, "
    "num_customers_test bigint"
)


def _fdr(spark, pvalues):
    rows = [(f"m{i}", p) for i, p in enumerate(pvalues)]
    df = spark.createDataFrame(rows, "metric_name string, p_value double")
    return {r.metric_name: r for r in inference.fdr_control(df).collect()}


@pytest.mark.parametrize(
    "pvalues, rejected",
    [
        ([0.001, 0.02, 0.03, 0.04], [True, False, False, False]),
        ([0.007, 0.011, 0.5, 0.9], [True, True, False, False]),
        ([0.01, 0.03, None], [True, True, False]),
        ([0.05], [True]),
        ([0.2, 0.3], [False, False]),
    ],
)
def test_benjamini_yekutieli(spark, pvalues, rejected):
    out = _fdr(spark, pvalues)
    assert [out[f"m{i}"].rejected for i in range(len(pvalues))] == rejected


def test_fdr_thresholds(spark):
    out = _fdr(spark, [0.01, 0.03, None])
    h = 1 + 1 / 2
    assert out["m0"].threshold == pytest.approx(0.05 / (2 * h))
    assert out["m1"].threshold == pytest.approx(0.05 * 2 / (2 * h))
    assert out["m2"].threshold is None


def test_cohort_gate(spark):
    rows = [
        ("s1", "a", 50, 50),
        ("s2", "a", 49, 500),
        ("s3", "a", None, 500),
        ("s4", "a", 60, 60),
        ("s4", "b", 10, 10),
    ]
    df = spark.createDataFrame(rows, "seg string, metric_name string, num_customers_ctrl bigint, num_customers_test bigint")
    gated = {r.seg: r.testable for r in inference.cohort_gate(df, ["seg"], 50).collect()}
    assert gated == {"s1": True, "s2": False, "s3": False, "s4": True}


def test_verdicts(spark):
    rows = [(True, -0.1, "INCREASING"), (True, 0.1, "INCREASING"), (True, 0.1, "DECREASING"), (False, 0.1, None)]
    df = spark.createDataFrame(rows, "rejected boolean, raw_delta double, good_direction string")
    got = [r.v for r in df.select(inference.verdict(F.col("rejected"), F.col("raw_delta"), F.col("good_direction")).alias("v")).collect()]
    assert got == ["worse", "better", "worse", "inconclusive"]


def test_normal_tail_matches_erfc(spark):
    from armscope.functions.distributions import normal_two_sided_p

    df = spark.createDataFrame([(z,) for z in (0.0, 1.0, 1.96, 3.5)], "z double")
    got = [r.p for r in df.select(normal_two_sided_p(F.col("z")).alias("p")).collect()]
    assert got == pytest.approx([math.erfc(z / math.sqrt(2)) for z in (0.0, 1.0, 1.96, 3.5)], rel=1e-12)


def _student_t_tail(t: float, nu: float, steps: int = 20000) -> float:
    """Two-sided tail by Simpson integration of the Student t density (test oracle)."""
    c = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)

    def pdf(x: float) -> float:
        return c * (1 + x * x / nu) ** (-(nu + 1) / 2)

    h = t / steps
    s = pdf(0) + pdf(t) + sum((4 if i % 2 else 2) * pdf(i * h) for i in range(1, steps))
    return 1 - 2 * s * h / 3


@pytest.mark.parametrize("t, nu", [(2.0, 10.0), (1.5, 3.7), (2.5, 942.77)])
def test_student_t_tail(spark, t, nu):
    from armscope.functions.distributions import student_t_two_sided_p

    df = spark.createDataFrame([(t, nu)], "t double, nu double")
    got = df.select(student_t_two_sided_p(F.col("t"), F.col("nu")).alias("p")).collect()[0].p
    assert got == pytest.approx(_student_t_tail(t, nu), abs=1e-9)


@pytest.mark.parametrize("nu, q975", [(1.0, 12.706205), (10.0, 2.228139), (30.0, 2.042272)])
def test_student_t_quantile(spark, nu, q975):
    from armscope.functions.distributions import student_t_quantile

    df = spark.createDataFrame([(nu,)], "nu double")
    got = df.select(student_t_quantile(0.975, F.col("nu")).alias("q")).collect()[0].q
    assert got == pytest.approx(q975, abs=1e-6)
