"""Two-sample tests of treatment against control: Welch's t-test and the Mann-Whitney U test.

Each test is one grouped aggregation (``by`` names the tests: variants,
experiments, replicates), so a whole battery runs as one Spark job.  Sample 1
is the treatment; 'greater' means the treatment is above the control.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import as_column
from feedlens.functions.distributions import ALTERNATIVES, normal_upper_tail, t_pvalue
from feedlens.operators.ranks import DEFAULT_RANGES, cumulative_before


def _alternatives(df: DataFrame, alternatives: Sequence[str]) -> DataFrame:
    for a in alternatives:
        if a not in ALTERNATIVES:
            raise ValueError(f"unknown alternative {a!r}")
    return df.withColumn("alternative", F.explode(F.array(*[F.lit(a) for a in alternatives])))


def welch_test(
    values: DataFrame,
    value: str,
    treatment,
    control,
    arm: str = "exp_group",
    by: Sequence[str] = (),
    alternatives: Sequence[str] = ALTERNATIVES,
) -> DataFrame:
    """Welch's unequal-variance t-test per ``by`` group and alternative.

    ``treatment`` and ``control`` are arm values or columns holding them.
    NULL values are ignored.  t, df and p are NULL when an arm has fewer than
    two values or both variances are 0.
    """
    by = list(by)
    v = F.col(value).cast("double")
    is_t = F.col(arm) == as_column(treatment)
    is_c = F.col(arm) == as_column(control)
    grouped = values.groupBy(*by) if by else values.groupBy()
    stats = grouped.agg(
        F.count(F.when(is_t, v)).alias("n_treatment"),
        F.count(F.when(is_c, v)).alias("n_control"),
        F.avg(F.when(is_t, v)).alias("mean_treatment"),
        F.avg(F.when(is_c, v)).alias("mean_control"),
        F.var_samp(F.when(is_t, v)).alias("_var_t"),
        F.var_samp(F.when(is_c, v)).alias("_var_c"),
    )
    a = F.col("_var_t") / F.col("n_treatment")
    b = F.col("_var_c") / F.col("n_control")
    valid = (F.col("n_treatment") >= 2) & (F.col("n_control") >= 2) & ((a + b) > 0)
    t = F.when(valid, (F.col("mean_treatment") - F.col("mean_control")) / F.sqrt(a + b))
    dof = F.when(valid, F.pow(a + b, 2) / (F.pow(a, 2) / (F.col("n_treatment") - 1) + F.pow(b, 2) / (F.col("n_control") - 1)))
    stats = stats.select(*by, "n_treatment", "n_control", "mean_treatment", "mean_control", t.alias("t"), dof.alias("df"))
    out = _alternatives(stats, alternatives)
    return out.select(
        *by, "alternative", "n_treatment", "n_control", "mean_treatment", "mean_control", "t", "df",
        t_pvalue(F.col("t"), F.col("df"), F.col("alternative")).alias("p_value"),
    )


def mann_whitney(
    values: DataFrame,
    value: str,
    treatment,
    control,
    arm: str = "exp_group",
    by: Sequence[str] = (),
    alternatives: Sequence[str] = ALTERNATIVES,
    ranges: int = DEFAULT_RANGES,
) -> DataFrame:
    """Mann-Whitney U test per ``by`` group and alternative, in its tie-corrected normal form.

    Values are pooled and given mid-ranks (see :mod:`feedlens.operators.ranks`;
    ``ranges=1`` ranks each group in one window, for parameter-bounded inputs); U1 is the treatment's rank sum
    minus n1 (n1 + 1) / 2, and z carries a 0.5 continuity correction.  p is
    NULL when an arm is empty or the deviation is 0.
    """
    by = list(by)
    is_t = F.col(arm) == as_column(treatment)
    is_c = F.col(arm) == as_column(control)
    rows = values.where(F.col(value).isNotNull() & (is_t | is_c))
    counts = rows.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(
        F.count_if(is_t).alias("_nt"), F.count_if(is_c).alias("_nc")
    ).withColumn("_n", F.col("_nt") + F.col("_nc"))
    ranked = cumulative_before(counts, by, "_v", "_n", ranges=ranges, name="_before")
    midrank = F.col("_before") + (F.col("_n") + 1) / 2.0
    tie = F.pow(F.col("_n").cast("double"), 3) - F.col("_n").cast("double")
    grouped = ranked.groupBy(*by) if by else ranked.groupBy()
    stats = grouped.agg(
        F.sum("_nt").cast("long").alias("n_treatment"),
        F.sum("_nc").cast("long").alias("n_control"),
        F.sum(F.col("_nt") * midrank).alias("_r1"),
        F.sum(tie).alias("_tie"),
    )
    n1 = F.col("n_treatment").cast("double")
    n2 = F.col("n_control").cast("double")
    n = n1 + n2
    nonempty = (F.col("n_treatment") > 0) & (F.col("n_control") > 0)
    u1 = F.when(nonempty, F.col("_r1") - n1 * (n1 + 1) / 2.0)
    sd = F.when(nonempty, F.sqrt(n1 * n2 / 12.0 * ((n + 1) - F.col("_tie") / (n * (n - 1)))))
    stats = stats.select(*by, "n_treatment", "n_control", u1.alias("u1"), sd.alias("_sd"), (n1 * n2).alias("_nn"))
    out = _alternatives(stats, alternatives)
    u2 = F.col("_nn") - F.col("u1")
    u = (
        F.when(F.col("alternative") == "greater", F.col("u1"))
        .when(F.col("alternative") == "less", u2)
        .otherwise(F.greatest(F.col("u1"), u2))
    )
    z = F.when(F.col("_sd") > 0, (u - F.col("_nn") / 2.0 - 0.5) / F.col("_sd"))
    tail = normal_upper_tail(z)
    p = F.when(F.col("alternative") == "two-sided", F.least(2.0 * tail, F.lit(1.0))).otherwise(tail)
    return out.select(*by, "alternative", "n_treatment", "n_control", "u1", p.alias("p_value"))


def decide(results: DataFrame, alpha: float = 0.05, p_value: str = "p_value") -> DataFrame:
    """Adds ``reject``: p strictly below ``alpha``; NULL when p is NULL."""
    p: Column = F.col(p_value)
    return results.withColumn("reject", F.when(p.isNotNull(), p < F.lit(alpha)))
