"""Normal and Student t distributions as Spark column expressions.

Spark SQL has no distribution functions, so tails are computed in the JVM by the
Apache Commons Math special functions that ship with Spark, called through
``try_reflect`` (NULL in, NULL out). Quantiles of the normal are constants; the
Student t quantile is found by bisection on its tail inside one higher-order
``aggregate`` expression. All of this runs once per comparison row, never per unit.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
# With few degrees of freedom the far quantiles are huge; the steps halve this range to double precision.
_BISECTION_STEPS = 110
_T_UPPER_BOUND = 1e15


def normal_quantile(p: float) -> float:
    """Quantile of the standard normal distribution."""
    return NormalDist().inv_cdf(p)


def normal_two_sided_p(z: Column) -> Column:
    """``2 (1 - Phi(|z|))``, computed as ``erfc(|z| / sqrt 2)`` for accuracy in the tail."""
    arg = (F.abs(z) / F.lit(2.0**0.5)).cast("double")
    return F.try_reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double")


def student_t_two_sided_p(t: Column, nu: Column) -> Column:
    """Two-sided p-value ``P(|T| > |t|)`` under Student t with ``nu`` (possibly fractional) d.f.

    Uses the identity ``P(|T| > t) = I_{nu/(nu+t^2)}(nu/2, 1/2)`` with the
    regularized incomplete beta function ``I``.
    """
    arg = (nu / (nu + t * t)).cast("double")
    return F.try_reflect(
        F.lit(_BETA), F.lit("regularizedBeta"), arg, (nu / 2).cast("double"), F.lit(0.5)
    ).cast("double")


def chi_square_upper_p(x: Column, dof: Column) -> Column:
    """Upper tail ``P(X > x)`` of the chi-square distribution with ``dof`` degrees of freedom.

    Equal to the regularized upper incomplete gamma ``Q(dof / 2, x / 2)``.
    """
    return F.try_reflect(
        F.lit(_GAMMA), F.lit("regularizedGammaQ"), (dof / 2).cast("double"), (x / 2).cast("double")
    ).cast("double")


def student_t_quantile(p: float, nu: Column) -> Column:
    """Upper quantile ``t`` with ``P(T <= t) = p`` (``0.5 < p < 1``) of Student t with ``nu`` d.f.

    Bisection against the two-sided tail ``2 (1 - p)``. NULL ``nu`` gives NULL.
    """
    if not 0.5 < p < 1.0:
        raise ValueError("quantile level must lie strictly between 0.5 and 1")
    target = F.lit(2.0 * (1.0 - p))
    df = nu.cast("double")

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        tail = student_t_two_sided_p(mid, df)
        return F.when(
            tail > target, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(_T_UPPER_BOUND).alias("hi"))
    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)),
        start,
        step,
        lambda acc: (acc["lo"] + acc["hi"]) / 2.0,
    )
    return F.when(df.isNotNull(), root)
