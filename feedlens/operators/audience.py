"""How people use both services over time: retention of new users, and sessions across services.

A user is active when they act in the feed or send a message; receiving one doesn't count.
User 0 stands for an unknown user and is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, day_literal, event_date, floor_to_slot, is_like, is_view, ntz, ratio, tidy, wall_clock_micros
from feedlens.operators.periods import between_dates, closed_slots

MICROS = 1_000_000


def user_events(feed: DataFrame, messages: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """user_id, time and on_feed of every feed action and sent message of known users over [start, end]."""
    rows = between_dates(feed, start, end).select("user_id", "time", F.lit(True).alias("on_feed")).unionByName(
        between_dates(messages, start, end).select("user_id", "time", F.lit(False).alias("on_feed"))
    )
    return rows.where(F.col("user_id") != 0)


def retention_cohorts(feed: DataFrame, messages: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Of the users first seen on each day, how many were active on every later day up to ``end``.

    One row per cohort and day since its date, also for days on which nobody came back.  Each user is
    reduced to the set of their dates in one shuffle, and that set is bounded by the period.
    """
    users = user_events(feed, messages, start, end).groupBy("user_id").agg(F.collect_set(event_date()).alias("dates"))
    active = users.select(F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date"))
    counts = active.groupBy("cohort_date", F.date_diff("date", "cohort_date").alias("day")).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = counts.where(F.col("day") == 0).select("cohort_date", F.col("active_users").alias("cohort_size"))
    days = F.sequence(F.lit(0), F.date_diff(day_literal(end), "cohort_date"))
    grid = sizes.select("cohort_date", "cohort_size", F.explode(days).alias("day"))
    filled = grid.join(counts, ["cohort_date", "day"], "left").withColumn("active_users", F.coalesce("active_users", F.lit(0)))
    return filled.select("cohort_date", "day", "cohort_size", "active_users", ratio("active_users", "cohort_size").alias("retention"))


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """user_id, first and last (microseconds since 1970), used_feed and used_messenger of each session.

    A session ends when its user does nothing for more than ``gap_minutes``.  Events are first
    merged per user and fixed interval of that length, within which no session can end.  So
    sorting a user's sessions takes at most one row per interval, however active they are.
    """
    gap = gap_minutes * 60 * MICROS
    timed = events.select("user_id", wall_clock_micros("time").alias("at"), "on_feed")
    merged = timed.groupBy("user_id", F.floor(F.col("at") / gap).alias("interval")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.bool_or("on_feed").alias("feed"), F.bool_or(~F.col("on_feed")).alias("messenger")
    )
    by_time = Window.partitionBy("user_id").orderBy("interval")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > gap, F.lit(True))
    numbered = merged.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.bool_or("feed").alias("used_feed"), F.bool_or("messenger").alias("used_messenger")
    )


def service_sessions(feed: DataFrame, messages: DataFrame, start: TimeLike, end: TimeLike, gap_minutes: int = 30) -> DataFrame:
    """Per date: users, sessions that used the feed only, the messenger only or both, and their mean length.

    A session belongs to the date of its first event.
    """
    sessions = user_sessions(user_events(feed, messages, start, end), gap_minutes)
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("first") / (86_400 * MICROS)).cast("int"))
    return sessions.groupBy(date.alias("date")).agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(~F.col("used_messenger")).alias("feed_only"),
        F.count_if(~F.col("used_feed")).alias("messenger_only"),
        F.count_if(F.col("used_feed") & F.col("used_messenger")).alias("both"),
        (F.avg(F.col("last") - F.col("first")) / MICROS).alias("mean_seconds"),
    )


def slot_breakdown(feed: DataFrame, messages: DataFrame, as_of: TimeLike, minutes: int = 15) -> DataFrame:
    """Which gender, age or platform accounts for each metric's change from the slot before the last closed one.

    One row per metric, dimension and segment with rows in either slot.  A user with rows in
    several segments counts in each.  ``share_pct`` compares a segment's change with that of all rows.
    """
    end = floor_to_slot(as_of, minutes)
    slot = dt.timedelta(minutes=minutes)
    known = lambda value: F.coalesce(value, F.lit("unknown"))
    dimensions = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
        F.struct(F.lit("gender").alias("dimension"), known(F.col("gender").cast("string")).alias("segment")),
        F.struct(F.lit("age").alias("dimension"), known(F.nullif("age", F.lit(0)).cast("string")).alias("segment")),
        F.struct(F.lit("os").alias("dimension"), known(tidy("os")).alias("segment")),
    )
    now = F.col("time") >= ntz(end - slot)

    def counted(log: DataFrame, counts: dict[str, Column], distinct: str | None = None) -> DataFrame:
        """Values of both slots for each segment; each user's rows are summed first."""
        rows = closed_slots(log, as_of, minutes, end - 2 * slot)
        sums = [F.count_if(c & when).alias(f"{name}{turn}") for name, c in counts.items() for turn, when in enumerate((now, ~now))]
        users = rows.select("user_id", "time", *[c for c in ("action",) if c in rows.columns], F.inline(dimensions)).groupBy("dimension", "segment", "user_id").agg(
            F.bool_or(now).alias("seen0"), F.bool_or(~now).alias("seen1"), *sums
        )
        names = [f"{name}{turn}" for name in counts for turn in (0, 1)]
        people = [F.count_if(f"seen{turn}").alias(f"{distinct}{turn}") for turn in (0, 1)] if distinct else []
        wide = users.groupBy("dimension", "segment").agg(*people, *[F.sum(c).alias(c) for c in names])
        metrics = [*([distinct] if distinct else []), *counts]
        return wide.select("dimension", "segment", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}0").alias("value"), F.col(f"{m}1").alias("previous_value")) for m in metrics])))

    rows = counted(feed, {"views": is_view(), "likes": is_like()}, "users").unionByName(counted(messages, {"messages_sent": F.lit(True)}))
    rows = rows.withColumn("change", F.col("value") - F.col("previous_value"))
    # One row for each metric.
    whole = rows.where("dimension = 'all'").select("metric", F.col("change").alias("whole"))
    out = rows.where("dimension <> 'all'").join(F.broadcast(whole), "metric")
    return out.select("metric", "dimension", "segment", "value", "previous_value", "change", (ratio("change", "whole") * 100).alias("share_pct"))
