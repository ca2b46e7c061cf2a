"""How far rows that arrive late change the figures of a published report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, event_date, is_like, is_view, ratio, wall_clock_micros
from feedlens.operators.periods import between_dates

DAY_SECONDS = 86_400


def _report_time(date: str, hour: int) -> Column:
    """The moment of the report on the morning after ``date``."""
    return F.date_add(date, 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def report_restatement(feed: DataFrame, messages: DataFrame, start: TimeLike, end: TimeLike, report_hour: int = 11) -> DataFrame:
    """Each day's figures from the rows that the next morning's report could see, and from all rows.

    ``settled_after`` counts the daily reports until every row of the day had arrived.  Both
    versions come from one pass over each log: users are reduced to their earliest arrival, so
    distinct users need no second count.
    """
    seen = F.col("insert_time") <= _report_time("date", report_hour)
    per_user = (
        between_dates(feed, start, end)
        .withColumn("date", event_date())
        .groupBy("date", "user_id")
        .agg(
            F.bool_or(seen).alias("seen"), F.max("insert_time").alias("arrived"),
            F.count_if(is_view() & seen).alias("views_reported"), F.count_if(is_view()).alias("views_final"),
            F.count_if(is_like() & seen).alias("likes_reported"), F.count_if(is_like()).alias("likes_final"),
        )
    )
    sums = ["views_reported", "views_final", "likes_reported", "likes_final"]
    feed_days = per_user.groupBy("date").agg(
        F.count_if("seen").alias("dau_reported"), F.count(F.lit(1)).alias("dau_final"), *[F.sum(c).alias(c) for c in sums], F.max("arrived").alias("feed_arrived")
    )
    message_days = between_dates(messages, start, end).withColumn("date", event_date()).groupBy("date").agg(
        F.count_if(seen).alias("messages_reported"), F.count(F.lit(1)).alias("messages_final"), F.max("insert_time").alias("messages_arrived")
    )
    days = feed_days.join(message_days, "date", "full")
    late = wall_clock_micros(F.greatest("feed_arrived", "messages_arrived")) - wall_clock_micros(_report_time("date", report_hour))
    settled = F.greatest(F.lit(1), F.ceil(late / (DAY_SECONDS * 1_000_000)).cast("int") + 1)
    counts = {c: F.coalesce(c, F.lit(0)) for c in ["dau_reported", "dau_final", *sums, "messages_reported", "messages_final"]}
    return days.withColumns(counts).select(
        "date", "dau_reported", "dau_final", *sums,
        ratio("likes_reported", "views_reported").alias("ctr_reported"), ratio("likes_final", "views_final").alias("ctr_final"),
        "messages_reported", "messages_final", settled.alias("settled_after"),
    )
