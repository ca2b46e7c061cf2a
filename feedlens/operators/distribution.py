"""Distribution summaries: describe a metric per group and equal-width histograms."""

from __future__ import annotations

from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.ranks import exact_quantiles

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def describe_metric(values: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of non-NULL values per group."""
    by = list(by)
    rows = values.where(F.col(value).isNotNull())
    moments = rows.groupBy(*by).agg(
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).cast("double").alias("min"),
        F.max(value).cast("double").alias("max"),
    )
    quartiles = exact_quantiles(rows, value, by, QUARTILES)
    out = quartiles.join(moments, by, "inner") if by else quartiles.crossJoin(moments)
    return out.select(*by, "n", "mean", "std", "min", "q25", "median", "q75", "max")


def _auto_width(n: Column, spread: Column, iqr: Column) -> Column:
    """Bin width: min(max(Freedman-Diaconis, range / (2 sqrt(n))), Sturges)."""
    fd = 2.0 * iqr / F.pow(n.cast("double"), 1.0 / 3.0)
    floor_fd = spread / (2.0 * F.sqrt(n.cast("double")))
    sturges = spread / (F.log2(n.cast("double")) + 1.0)
    return F.least(F.greatest(fd, floor_fd), sturges)


def histogram(
    values: DataFrame,
    value: str,
    by: Sequence[str] = (),
    edges_by: Sequence[str] = (),
    bins: Union[int, str] = 20,
    lower: float | None = None,
    upper: float | None = None,
) -> DataFrame:
    """Equal-width histogram of non-NULL values per ``by`` group, on edges shared within ``edges_by``.

    Edges span the pooled range of each ``edges_by`` group (or [lower, upper]
    when both are given); bin i covers [lo + i w, lo + (i + 1) w) and the last
    bin also holds the maximum.  A zero range gives one bin [v - 0.5, v + 0.5].
    ``bins='auto'`` picks the width from the pooled values.  Every group gets
    every bin, zero counts included.
    """
    by, edges_by = list(by), list(edges_by)
    rows = values.where(F.col(value).isNotNull()).withColumn("_v", F.col(value).cast("double"))
    grouped = rows.groupBy(*edges_by) if edges_by else rows.groupBy()
    stats = grouped.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    if lower is not None and upper is not None:
        stats = stats.withColumn("_lo", F.lit(float(lower))).withColumn("_hi", F.lit(float(upper)))
    spread = F.col("_hi") - F.col("_lo")
    if bins == "auto":
        iqr = exact_quantiles(rows, "_v", edges_by, {"_q1": 0.25, "_q3": 0.75}).select(
            *edges_by, (F.col("_q3") - F.col("_q1")).alias("_iqr")
        )
        stats = stats.join(iqr, edges_by, "inner") if edges_by else stats.crossJoin(iqr)
        width = _auto_width(F.col("_n"), spread, F.col("_iqr"))
        nbins = F.when(spread > 0, F.ceil(spread / width)).otherwise(F.lit(1)).cast("int")
    else:
        nbins = F.lit(int(bins))
    stats = stats.withColumn("_bins", F.when(spread > 0, nbins).otherwise(F.lit(1)).cast("int"))
    stats = stats.select(
        *edges_by,
        "_bins",
        F.when(spread > 0, F.col("_lo")).otherwise(F.col("_lo") - 0.5).alias("_first"),
        F.when(spread > 0, F.col("_hi")).otherwise(F.col("_hi") + 0.5).alias("_last"),
    ).withColumn("_step", (F.col("_last") - F.col("_first")) / F.col("_bins"))

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("_bins"), F.col("_last")).otherwise(i * F.col("_step") + F.col("_first"))

    joined = rows.join(F.broadcast(stats), edges_by, "inner") if edges_by else rows.crossJoin(F.broadcast(stats))
    raw = F.floor((F.col("_v") - F.col("_first")) * (F.col("_bins") / (F.col("_last") - F.col("_first")))).cast("int")
    joined = joined.withColumn("_i", F.least(F.greatest(raw, F.lit(0)), F.col("_bins") - 1))
    joined = joined.withColumn("_i", F.when(F.col("_v") < edge(F.col("_i")), F.col("_i") - 1).otherwise(F.col("_i")))
    joined = joined.withColumn(
        "_i",
        F.when((F.col("_v") >= edge(F.col("_i") + 1)) & (F.col("_i") != F.col("_bins") - 1), F.col("_i") + 1).otherwise(F.col("_i")),
    )
    counts = joined.groupBy(*by, F.col("_i").alias("bin")).agg(F.count(F.lit(1)).alias("count"))

    groups = rows.select(*by).distinct()
    extra = [c for c in edges_by if c not in by]
    if extra:
        raise ValueError("edges_by must be a subset of by")
    grid = groups.join(F.broadcast(stats), edges_by, "inner") if edges_by else groups.crossJoin(F.broadcast(stats))
    grid = grid.select(*by, "_bins", "_first", "_last", "_step", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin")).alias("lower"),
        edge(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def engagement_profile(units: DataFrame, arm: str = "exp_group", metrics: Sequence[str] = ("posts", "views", "likes"), bins: int = 20) -> DataFrame:
    """Histograms of per-user posts, views and likes per arm, on edges shared by the arms."""
    long = units.select(arm, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot([arm], list(metrics), "metric", "value")
    return histogram(long, "value", by=["metric", arm], edges_by=["metric"], bins=bins).select(
        "metric", arm, "bin", "lower", "upper", "count"
    )

