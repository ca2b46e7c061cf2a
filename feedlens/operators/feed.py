"""Feed metrics: per-user experiment units, daily KPIs, posts, user-days and slots.

All counts are exact.  ``views`` and ``likes`` count rows whose action is
exactly ``view`` or ``like``; other actions still count as activity (DAU,
coverage).  Repeated deliveries count each time.  CTR is likes over views and
NULL when there are no views.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, event_date, hour_minute, likes, ratio, slot_start, views
from feedlens.operators.periods import between_dates, closed_slots, previous_day, select_arms, trailing_days

ARM = "exp_group"


def user_metrics(feed: DataFrame, start: TimeLike, end: TimeLike, arms: Sequence[int] | None = None, posts: bool = True) -> DataFrame:
    """Likes, views, distinct posts (unless left out) and CTR per (arm, user) over [start, end].

    Rows with a NULL arm are left out; a user seen under two arms gets a row in each.
    """
    rows = between_dates(feed, start, end)
    rows = select_arms(rows, arms) if arms is not None else rows.where(F.col(ARM).isNotNull())
    return unit_metrics(rows, [ARM], posts)


def unit_metrics(rows: DataFrame, keys: Sequence[str], posts: bool = True) -> DataFrame:
    """Likes, views, distinct non-NULL posts and CTR per ``keys`` + user.

    Counting posts shuffles nearly every event; without it a user's rows are summed before the shuffle.
    """
    distinct_posts = [F.count_distinct("post_id").alias("posts")] if posts else []
    return (
        rows.groupBy(*keys, "user_id")
        .agg(likes().alias("likes"), views().alias("views"), *distinct_posts)
        .withColumn("ctr", ratio("likes", "views"))
    )


def pooled_ratio(units: DataFrame, by: Sequence[str] = (ARM,), num: str = "likes", den: str = "views", name: str = "ctr") -> DataFrame:
    """Sum of ``num`` over sum of ``den`` per group (not the mean of the units' ratios).

    ``units`` holds one row per user and group, so ``users`` is a row count.
    """
    return (
        units.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum(num).cast("long").alias(num),
            F.sum(den).cast("long").alias(den),
        )
        .withColumn(name, ratio(num, den))
    )


def _kpis():
    return [
        F.count_distinct("user_id").alias("dau"),
        views().alias("views"),
        likes().alias("likes"),
    ]


def feed_day_kpis(feed: DataFrame, as_of: TimeLike) -> DataFrame:
    """One row for the day before ``as_of``: date, DAU, views, likes and CTR.

    The row exists even without events (counts 0, date and CTR NULL).
    """
    rows = previous_day(feed, as_of)
    return (
        rows.agg(F.max(event_date()).alias("date"), *_kpis())
        .withColumn("ctr", ratio("likes", "views"))
        .select("date", "dau", "views", "likes", "ctr")
    )


def daily_kpis(rows: DataFrame) -> DataFrame:
    """DAU, views, likes and CTR per calendar date with events."""
    return (
        rows.groupBy(event_date().alias("date"))
        .agg(*_kpis())
        .withColumn("ctr", ratio("likes", "views"))
    )


def feed_daily_kpis(feed: DataFrame, as_of: TimeLike, days: int = 7) -> DataFrame:
    """Daily KPIs of the ``days`` complete days before ``as_of``; days without events have no row."""
    return daily_kpis(trailing_days(feed, as_of, days))


def post_metrics(feed: DataFrame, as_of: TimeLike) -> DataFrame:
    """Per post for the day before ``as_of``: coverage (distinct users), views and likes."""
    rows = previous_day(feed, as_of).where(F.col("post_id").isNotNull())
    return rows.groupBy("post_id").agg(
        F.count_distinct("user_id").alias("coverage"), views().alias("views"), likes().alias("likes")
    )


USER_DAY_KEYS = ["date", "user_id", "gender", "age", "os"]


def user_day_counts(rows: DataFrame) -> DataFrame:
    """Views and likes per (date, user, gender, age, os); NULL attributes form their own groups."""
    return (
        rows.groupBy(event_date().alias("date"), "user_id", "gender", "age", "os")
        .agg(views().alias("views"), likes().alias("likes"))
    )


def feed_user_daily(feed: DataFrame, as_of: TimeLike, days: int = 8) -> DataFrame:
    """Views and likes per (date, user, gender, age, os) over the ``days`` days before ``as_of``."""
    return user_day_counts(trailing_days(feed, as_of, days))


def slot_metrics(rows: DataFrame, minutes: int = 15) -> DataFrame:
    """Distinct users, views, likes and CTR per slot, with the slot's date and ``HH:mm``."""
    return (
        rows.groupBy(slot_start("time", minutes).alias("slot"))
        .agg(F.count_distinct("user_id").alias("users"), views().alias("views"), likes().alias("likes"))
        .select(
            "slot",
            F.to_date("slot").alias("date"),
            hour_minute("slot").alias("hm"),
            "users",
            "views",
            "likes",
            ratio("likes", "views").alias("ctr"),
        )
    )


def feed_slots(feed: DataFrame, as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None) -> DataFrame:
    """Feed slot metrics from ``since`` (yesterday 00:00) up to the open slot at ``as_of``."""
    return slot_metrics(closed_slots(feed, as_of, minutes, since), minutes)
