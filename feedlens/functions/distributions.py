"""Tail probabilities of the Student t and normal distributions as JVM expressions.

Spark ships Apache Commons Math, so the regularized incomplete beta function
and ``erfc`` are reached with ``reflect``.  ``reflect`` is non-deterministic to
the optimizer and fails on NULL input, so callers apply these functions in a
projection after aggregation, and every call is guarded.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"

ALTERNATIVES = ("two-sided", "greater", "less")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def t_two_sided(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom; NULL on NULL input."""
    t, df = _col(t), _col(df)
    x = df / (df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    p = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), (df / 2.0).cast("double"), F.lit(0.5)).cast("double")
    return F.when(ok, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def t_pvalue(t, df, alternative) -> Column:
    """p-value of a t statistic: 'two-sided', 'greater' (P(T >= t)) or 'less' (P(T <= t))."""
    t = _col(t)
    alt = _col(alternative) if not isinstance(alternative, str) or alternative not in ALTERNATIVES else F.lit(alternative)
    two = t_two_sided(t, df)
    half = two / 2.0
    upper = F.when(t >= 0, half).otherwise(1.0 - half)
    lower = F.when(t <= 0, half).otherwise(1.0 - half)
    return (
        F.when(alt == "two-sided", two)
        .when(alt == "greater", upper)
        .when(alt == "less", lower)
    )


def normal_upper_tail(z) -> Column:
    """P(Z >= z) for a standard normal Z; NULL on NULL input."""
    z = _col(z)
    ok = z.isNotNull() & ~F.isnan(z)
    arg = (z / F.lit(math.sqrt(2.0))).cast("double")
    return F.when(ok, F.reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double") / 2.0)
