"""Dashboard datasets: feed overview, service overlap and today's slots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, event_date, likes, ratio, to_datetime, views
from feedlens.operators.feed import feed_slots
from feedlens.operators.periods import between_dates


def feed_overview(feed: DataFrame, start: TimeLike, end: TimeLike, grain: str = "day") -> DataFrame:
    """Users, posts, views, likes and CTR per period of ``grain`` ('day', 'week', 'month')."""
    rows = between_dates(feed, start, end)
    period = event_date() if grain == "day" else F.to_date(F.date_trunc(grain, F.col("time")))
    return (
        rows.groupBy(period.alias("date"))
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("post_id").alias("posts"),
            views().alias("views"),
            likes().alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def service_overlap(feed: DataFrame, messages: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Per day: distinct users active on the feed only, the messenger only (as senders) or both.

    Each side is reduced to distinct user-days before the join, so repeated
    rows and heavy users never reach the shuffle more than once per day.
    """
    feed_days = between_dates(feed, start, end).select(event_date().alias("date"), "user_id").distinct().withColumn("on_feed", F.lit(True))
    msg_days = between_dates(messages, start, end).select(event_date().alias("date"), "user_id").distinct().withColumn("on_messenger", F.lit(True))
    days = feed_days.join(msg_days, ["date", "user_id"], "full")
    on_feed = F.coalesce(F.col("on_feed"), F.lit(False))
    on_msg = F.coalesce(F.col("on_messenger"), F.lit(False))
    return days.groupBy("date").agg(
        F.count_if(on_feed & ~on_msg).alias("feed_only"),
        F.count_if(~on_feed & on_msg).alias("messenger_only"),
        F.count_if(on_feed & on_msg).alias("both"),
    )


def messenger_overview(messages: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Per day: senders, receivers (non-NULL), messages and messages per sender."""
    rows = between_dates(messages, start, end)
    return (
        rows.groupBy(event_date().alias("date"))
        .agg(
            F.count_distinct("user_id").alias("senders"),
            F.count_distinct("receiver_id").alias("receivers"),
            F.count(F.lit(1)).alias("messages"),
        )
        .withColumn("messages_per_sender", ratio("messages", "senders"))
    )


def feed_today(feed: DataFrame, as_of: TimeLike, minutes: int = 15) -> DataFrame:
    """Closed slots of the day of ``as_of``: users, views, likes and CTR."""
    t = to_datetime(as_of)
    midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
    return feed_slots(feed, as_of, minutes, since=midnight).select("slot", "hm", "users", "views", "likes", "ctr")
