"""Anomaly checks of slot metrics: isolation-forest scores, deviations, alert texts and context.

A series is one row per slot and metric, ordered by slot; history counts rows,
not time, so a missing slot lengthens it.  Each slot is checked against the
``n - 1`` rows before it with a fresh isolation forest, as a scheduled check
would fit one per run.  Only the checked value's path through each tree is
followed: at every depth the cut is drawn uniformly between the node's minimum
and maximum, the history points on the value's side are kept, and the path
stops at the depth limit or at a node of one point or one distinct value.
Cuts are hashes of (seed, metric, slot, tree, depth), so scores repeat exactly
on rerun.  The window is partitioned by metric and holds one row per slot, so
its size grows with the time span, not with the event volume.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.functions.formatting import two_decimals
from feedlens.functions.hashing import uniform

EULER_GAMMA = 0.5772156649

# (metric name, slot table column) of the six checked metrics, in report order.
SLOT_METRICS = [
    ("users", "feed_users"),
    ("views", "views"),
    ("likes", "likes"),
    ("ctr", "ctr"),
    ("messages_sent", "messages_sent"),
    ("messages_received", "messages_received"),
]


def average_path_length(k) -> Column:
    """c(k): mean path length of an unsuccessful search in a binary search tree of k points."""
    k = F.col(k) if isinstance(k, str) else k
    kd = k.cast("double")
    general = 2.0 * (F.log(kd - 1.0) + F.lit(EULER_GAMMA)) - 2.0 * (kd - 1.0) / kd
    return F.when(k <= 1, F.lit(0.0)).when(k == 2, F.lit(1.0)).otherwise(general)


def average_path_length_value(k: int) -> float:
    """c(k) as a number."""
    if k <= 1:
        return 0.0
    if k == 2:
        return 1.0
    return 2.0 * (math.log(k - 1.0) + EULER_GAMMA) - 2.0 * (k - 1.0) / k


def metric_series(slots: DataFrame, metrics: Sequence[tuple[str, str]] = SLOT_METRICS) -> DataFrame:
    """Long rows (metric, slot, value) of the slot table's metric columns."""
    wide = slots.select("slot", *[F.col(c).cast("double").alias(m) for m, c in metrics])
    return wide.unpivot(["slot"], [m for m, _ in metrics], "metric", "value").select("metric", "slot", "value")


def history(series: DataFrame, n: int = 20, name: str = "history") -> DataFrame:
    """Adds ``name``: the values of the ``n - 1`` rows before each row of its metric, oldest first."""
    w = Window.partitionBy("metric").orderBy("slot").rowsBetween(-(n - 1), -1)
    return series.withColumn(name, F.collect_list("value").over(w))


def previous(series: DataFrame, name: str = "previous_value") -> DataFrame:
    """Adds ``name``: the last earlier value that is not NULL, whatever the time gap; NULL if there is none."""
    earlier = Window.partitionBy("metric").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return series.withColumn(name, F.last("value", ignorenulls=True).over(earlier))


def isolation_scores(series: DataFrame, n: int = 20, trees: int = 10, threshold: float = 0.5, seed: int = 42) -> DataFrame:
    """Score each row of (metric, slot, value) against the ``n - 1`` rows before it.

    Adds ``score`` (NULL with a shorter history, exactly 0.5 for a constant
    history) and ``is_alert`` (score above ``threshold``; false when NULL).
    Rows with a NULL value are left out of the series.
    """
    points = n - 1
    max_depth = max(int(math.ceil(math.log2(points))), 1) if points > 1 else 1
    norm = average_path_length_value(points)
    rows = history(series.where(F.col("value").isNotNull() & ~F.isnan("value")), n, "_hist")
    full = F.size("_hist") == points
    rows = rows.withColumn("_const", full & (F.array_min("_hist") == F.array_max("_hist")))

    forest = rows.where(full & ~F.col("_const")).select(
        "metric", "slot", "value", F.col("_hist").alias("_pts"), F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree")
    ).withColumn("_depth", F.lit(0))
    for depth in range(max_depth):
        forest = forest.withColumns(
            {"_mn": F.array_min("_pts"), "_mx": F.array_max("_pts"), "_sz": F.size("_pts")}
        )
        active = (F.col("_sz") > 1) & (F.col("_mn") < F.col("_mx"))
        cut = F.col("_mn") + uniform(seed, "metric", "slot", "_tree", F.lit(depth)) * (F.col("_mx") - F.col("_mn"))
        forest = forest.withColumn("_cut", cut).withColumn("_left", F.col("value") <= F.col("_cut"))
        kept = F.filter("_pts", lambda p: F.when(F.col("_left"), p <= F.col("_cut")).otherwise(p > F.col("_cut")))
        forest = forest.select(
            "metric", "slot", "value", "_tree",
            F.when(active, kept).otherwise(F.col("_pts")).alias("_pts"),
            (F.col("_depth") + active.cast("int")).alias("_depth"),
        )
    paths = forest.select("metric", "slot", (F.col("_depth") + average_path_length(F.size("_pts"))).alias("_path"))
    mean_path = paths.groupBy("metric", "slot").agg(F.avg("_path").alias("_mean_path"))
    scored = rows.join(mean_path, ["metric", "slot"], "left")
    score = (
        F.when(F.col("_const"), F.lit(0.5))
        .when(full, F.pow(F.lit(2.0), -F.col("_mean_path") / F.lit(norm)))
    )
    return scored.select(
        "metric", "slot", "value", score.alias("score"),
        F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_alert"),
    )


def deviation(series: DataFrame) -> DataFrame:
    """Adds ``previous_value`` (see :func:`previous`) and ``deviation`` = |value - previous| / previous x 100.

    The deviation is 0 when the previous value is 0, and NULL when either value is.
    """
    out = previous(series)
    dev = (
        F.when(F.col("previous_value").isNull() | F.col("value").isNull(), F.lit(None).cast("double"))
        .when(F.col("previous_value") == 0, F.lit(0.0))
        .otherwise(F.abs(F.col("value") - F.col("previous_value")) / F.col("previous_value") * 100.0)
    )
    return out.withColumn("deviation", dev)


def latest(series: DataFrame, k: int = 1, name: str = "position") -> DataFrame:
    """The last ``k`` rows of each metric, ``name`` counting back from ``k`` at the latest slot."""
    w = Window.partitionBy("metric").orderBy(F.col("slot").desc())
    ranked = series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked.withColumn(name, (F.lit(k + 1) - F.col("_rn")).cast("int")).drop("_rn")


def detect_alerts(
    slots: DataFrame,
    metrics: Sequence[tuple[str, str]] = SLOT_METRICS,
    latest_only: bool = True,
    n: int = 20,
    trees: int = 10,
    threshold: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Score the slot table's metrics: the latest slot of each (``latest_only``) or every slot.

    Returns (metric, slot, value, previous_value, deviation, score, is_alert).
    """
    return series_alerts(metric_series(slots, metrics), latest_only, n, trees, threshold, seed)


def series_alerts(series: DataFrame, latest_only: bool = True, n: int = 20, trees: int = 10, threshold: float = 0.5, seed: int = 42) -> DataFrame:
    """``detect_alerts`` for a long series of (metric, slot, value).

    With ``latest_only``, each metric has one row, that of its latest slot, also when the value is
    NULL there; an older slot never takes its place.  Histories hold the last values that are not
    NULL, and only the rows that the latest slot is scored against are kept.
    """
    checked = deviation(series)
    if latest_only:
        checked = latest(checked, 1).drop("position")
        series = latest(series.where(F.col("value").isNotNull() & ~F.isnan("value")), n).drop("position")
    scored = isolation_scores(series, n, trees, threshold, seed).drop("value")
    return checked.join(scored, ["metric", "slot"], "left" if latest_only else "inner").select(
        "metric", "slot", "value", "previous_value", "deviation", "score", F.coalesce("is_alert", F.lit(False)).alias("is_alert")
    )


def threshold_review(scores: DataFrame, thresholds: Sequence[str], metrics: Sequence[str] = tuple(m for m, _ in SLOT_METRICS)) -> DataFrame:
    """How many scored slots of each metric every threshold would flag, from one pass over ``scores``.

    Every pair of metric and threshold has a row, without scored slots too.  Thresholds are
    decimals of two places, written as text.
    """
    scored = scores.where(F.col("score").isNotNull())
    flags = [F.count_if(F.col("score") > F.lit(float(t))).alias(f"_{i}") for i, t in enumerate(thresholds)]
    counts = scored.groupBy("metric").agg(F.count(F.lit(1)).alias("slots"), *flags)
    every = scores.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
    pairs = F.array(*[F.struct(F.lit(t).cast("decimal(3,2)").alias("threshold"), F.coalesce(f"_{i}", F.lit(0)).alias("alerts")) for i, t in enumerate(thresholds)])
    rows = every.join(counts, "metric", "left").select("metric", F.coalesce("slots", F.lit(0)).alias("slots"), F.inline(pairs))
    return rows.select("metric", "threshold", "slots", "alerts", (ratio("alerts", "slots") * 100).alias("alert_pct"))


def alert_messages(alerts: DataFrame, keep_slot: bool = False) -> DataFrame:
    """Alert text for flagged rows: metric, current value, deviation in percent and slot time."""
    flagged = alerts.where(F.col("is_alert"))
    hm = F.date_format("slot", "HH:mm")
    text = F.concat(
        F.lit("Alert: "), F.col("metric"),
        F.lit(" is "), two_decimals("value"),
        F.lit(" at "), hm,
        F.lit(", deviation from the previous slot "), F.concat(two_decimals("deviation"), F.lit("%")),
    )
    slot = ["slot"] if keep_slot else []
    return flagged.select("metric", *slot, "value", "deviation", hm.alias("hm"), text.alias("text"))


def alert_context(series: DataFrame, alerts: DataFrame, points: int = 20) -> DataFrame:
    """The last ``points`` rows of each flagged metric's series, ending at its latest slot."""
    flagged = alerts.where(F.col("is_alert")).select("metric").distinct()
    recent = latest(series, points)
    return recent.join(F.broadcast(flagged), "metric", "left_semi").select("metric", "slot", "position", "value")
