"""Ranks, positions and exact quantiles without a single-task window.

A window ordered over a whole group runs in one task.  Here each group's
distinct values are cut into ``ranges`` value ranges at approximate quantiles;
running totals are taken inside each range (one task per range) and the
ranges' own totals give the offsets.  The result is exact; only the balance
of the ranges is approximate.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    The distinct-value tables below feed several branches (range bounds,
    per-range totals, running sums).  Column pruning makes those branches
    differ, so Spark cannot share their exchanges; without this each branch
    would rescan the events.
    """
    from feedlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _join_small(df: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join a table with one row per group (bounded by the number of groups) by broadcast."""
    if on:
        return df.join(F.broadcast(small), list(on), "inner")
    return df.crossJoin(F.broadcast(small))


def cumulative_before(
    counts: DataFrame, by: Sequence[str], order: str, weight: str, ranges: int = DEFAULT_RANGES, name: str = "before"
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over rows of the same group with a smaller ``order``.

    ``counts`` holds one row per (group, order value).  ``ranges=1`` uses one
    window per group, for inputs whose size a parameter bounds (replicates).
    """
    by = list(by)
    if ranges <= 1:
        whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
        upto_row = whole.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn(name, F.coalesce(F.sum(weight).over(upto_row), F.lit(0)))
    counts = materialize(counts)
    probs = [i / ranges for i in range(1, ranges)]
    grouped = counts.groupBy(*by) if by else counts.groupBy()
    bounds = grouped.agg(F.percentile_approx(order, probs, 10000).alias("_bounds"))
    ranged = _join_small(counts, bounds, by).withColumn(
        "_range", F.size(F.filter("_bounds", lambda b: b < F.col(order))).cast("int")
    ).drop("_bounds")
    totals = ranged.groupBy(*by, "_range").agg(F.sum(weight).alias("_total"))
    upto = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1) if by else Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", F.coalesce(F.sum("_total").over(upto), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    out = within.join(F.broadcast(offsets), [*by, "_range"], "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_range", "_offset", "_local")


def exact_quantiles(values: DataFrame, value: str, by: Sequence[str], probs: Mapping[str, float], ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Exact quantiles per group, interpolated linearly at position p x (n - 1) of the sorted values.

    Returns one row per group with ``n`` and one column per entry of ``probs``.
    """
    by = list(by)
    rows = values.where(F.col(value).isNotNull())
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_before(counts, by, value, "_c", ranges, "_before")
    grouped = ranked.groupBy(*by) if by else ranked.groupBy()
    sizes = grouped.agg(F.sum("_c").alias("n"))
    withn = _join_small(ranked, sizes, by)

    def at(pos: Column) -> Column:
        hit = (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_c"))
        return F.max(F.when(hit, F.col(value).cast("double")))

    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        aggs.append(at(F.floor(pos)).alias(f"_{name}_lo"))
        aggs.append(at(F.ceil(pos)).alias(f"_{name}_hi"))
    grouped = withn.groupBy(*by, "n")
    picked = grouped.agg(*aggs)
    cols = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*by, F.col("n").cast("long").alias("n"), *cols)
