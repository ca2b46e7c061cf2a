"""Experiment units and metric transforms: registry arms, smoothing, linearization, hash buckets.

Units are one row per (group, arm, user) with likes and views.  Arm-level
statistics have one row per (group, arm), a size fixed by the experiment
design, so they are broadcast onto the units.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import as_column, likes, ratio, views
from feedlens.functions.hashing import hash_bucket
from feedlens.operators.feed import ARM, user_metrics
from feedlens.operators.periods import between_dates

REGISTRY_KEYS = ["experiment_id", "control_group", "treatment_group"]


@dataclass(frozen=True)
class ExperimentSpec:
    """One registered experiment: its arms and its test period (both days included)."""

    experiment_id: int
    control: int
    treatment: int
    start: dt.date
    end: dt.date
    kind: str = "ab"
    name: str = ""


def experiment_spec(registry: DataFrame, experiment_id: int, until: dt.date | None = None) -> ExperimentSpec:
    """Look one experiment up in the registry (a metadata read of at most two rows).

    A running experiment (no end date) ends at ``until``, or is refused.
    """
    rows = registry.where(F.col("experiment_id") == F.lit(int(experiment_id))).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"experiment {experiment_id} is registered {len(rows)} times")
    r = rows[0]
    end = r["end_date"] or until
    if end is None:
        raise ValueError(f"experiment {experiment_id} is still running; pass an end day")
    return ExperimentSpec(int(r["experiment_id"]), int(r["control_group"]), int(r["treatment_group"]), r["start_date"], end, r["kind"], (r["name"] or "").strip())


def experiment_units(feed: DataFrame, spec: ExperimentSpec, posts: bool = False) -> DataFrame:
    """Per (arm, user) likes, views, distinct posts if asked for, and CTR of one experiment, tagged with its registry keys."""
    units = user_metrics(feed, spec.start, spec.end, [spec.control, spec.treatment], posts)
    return units.select(
        F.lit(spec.experiment_id).cast("long").alias("experiment_id"),
        F.lit(spec.control).cast("int").alias("control_group"),
        F.lit(spec.treatment).cast("int").alias("treatment_group"),
        *units.columns,
    )


def registry_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Per (experiment, arm, user) likes, views and CTR of every experiment in ``experiments``, in one job.

    Events are first summed per day, arm and user.  These sums then join the arms of all
    experiments whose period covers the day, so experiments sharing an arm or a period are
    computed independently and no single event is joined.
    """
    span = experiments.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).collect()[0]
    arms = experiments.select(
        *[F.col(c) for c in REGISTRY_KEYS],
        "start_date",
        "end_date",
        F.explode(F.array("control_group", "treatment_group")).alias(ARM),
    ).distinct()
    rows = feed
    if span["lo"] is not None:
        rows = between_dates(feed, span["lo"], span["hi"])
    daily = rows.groupBy(F.to_date("time").alias("day"), ARM, "user_id").agg(likes().alias("likes"), views().alias("views"))
    covered = daily.join(arms, ARM).where(F.col("day").between(F.col("start_date"), F.col("end_date")))
    units = covered.groupBy(*REGISTRY_KEYS, ARM, "user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    return units.withColumn("ctr", ratio("likes", "views"))


def arm_pooled(units: DataFrame, by: Sequence[str], num: str = "likes", den: str = "views") -> DataFrame:
    """Pooled ratio g per (group, arm): sum of ``num`` over sum of ``den``."""
    return units.groupBy(*by, ARM).agg(ratio(F.sum(num), F.sum(den)).alias("_g"))


def smoothed_ratio(units: DataFrame, by: Sequence[str] = (), alpha: float = 5.0, num: str = "likes", den: str = "views", name: str = "smoothed_ctr") -> DataFrame:
    """(num + alpha g) / (den + alpha), g being the pooled ratio of the unit's own arm."""
    by = list(by)
    g = arm_pooled(units, by, num, den)
    out = units.join(F.broadcast(g), [*by, ARM], "left")
    value = (F.col(num) + F.lit(alpha) * F.col("_g")) / (F.col(den) + F.lit(alpha))
    return out.withColumn(name, value.cast("double")).drop("_g")


def linearize(units: DataFrame, control, by: Sequence[str] = (), num: str = "likes", den: str = "views", name: str = "linearized") -> DataFrame:
    """num - g den in every arm, g being the control arm's pooled ratio in the unit's group."""
    by = list(by)
    is_c = F.col(ARM) == as_column(control)
    grouped = units.groupBy(*by) if by else units.groupBy()
    g = grouped.agg(ratio(F.sum(F.when(is_c, F.col(num))), F.sum(F.when(is_c, F.col(den)))).alias("_g"))
    out = units.join(F.broadcast(g), by, "left") if by else units.crossJoin(F.broadcast(g))
    return out.withColumn(name, (F.col(num) - F.col("_g") * F.col(den)).cast("double")).drop("_g")


def with_buckets(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Adds ``bucket``: the unsigned seed-0 xxHash64 of the 32-bit user ID modulo ``buckets``."""
    return units.withColumn("bucket", hash_bucket("user_id", buckets))


def bucket_ratio(units: DataFrame, by: Sequence[str] = (), buckets: int = 50, num: str = "likes", den: str = "views", name: str = "bucket_ctr") -> DataFrame:
    """Users, sums and pooled ratio per (group, arm, hash bucket); empty buckets have no row."""
    by = list(by)
    return (
        with_buckets(units, buckets)
        .groupBy(*by, ARM, "bucket")
        .agg(F.count(F.lit(1)).alias("users"), F.sum(num).cast("long").alias(num), F.sum(den).cast("long").alias(den))
        .withColumn(name, ratio(num, den))
    )

