"""Feed-and-messenger product metrics: user-days, daily KPIs, rankings and slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, day_literal, event_date, hour_minute, likes, ntz, ratio, to_datetime, views
from feedlens.operators.messenger import MESSENGER_COUNTS, messenger_user_daily
from feedlens.operators.periods import yesterday

USER_DAY_KEYS = ["date", "user_id", "gender", "age", "os"]


def product_user_daily(feed_days: DataFrame, sent_daily: DataFrame, received_daily: DataFrame) -> DataFrame:
    """User-days active on both services, matched on (date, user, gender, age, os).

    ``feed_days`` are feed user-day counts, ``sent_daily`` messages sent per the
    same keys and ``received_daily`` messages received per (date, receiver).
    Keys must all be non-NULL to match.  Received counts are per (date, user),
    so a user with two attribute sets carries them on both rows.
    """
    received = received_daily.withColumnRenamed("receiver_id", "user_id")
    both = feed_days.join(sent_daily, USER_DAY_KEYS, "inner")
    out = both.join(received, ["date", "user_id"], "left")
    return out.select(
        *USER_DAY_KEYS,
        "views",
        "likes",
        "messages_sent",
        "users_sent",
        F.coalesce("messages_received", F.lit(0)).cast("long").alias("messages_received"),
        F.coalesce("users_received", F.lit(0)).cast("long").alias("users_received"),
        ratio("likes", "views").alias("ctr"),
    )


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Rows without any NULL (in ``subset`` when given)."""
    return df.na.drop(how="any", subset=subset)


def user_daily(feed_rows: DataFrame, message_rows: DataFrame, audience: str = "both") -> DataFrame:
    """User-days over the given rows: ``'both'`` services (attribute-matched) or ``'any'`` service."""
    from feedlens.operators.feed import user_day_counts
    from feedlens.operators.messenger import messages_received_daily, messages_sent_daily

    if audience == "both":
        return product_user_daily(user_day_counts(feed_rows), messages_sent_daily(message_rows), messages_received_daily(message_rows))
    if audience == "any":
        return product_user_daily_any(feed_rows, message_rows)
    raise ValueError(f"audience must be 'both' or 'any', not {audience!r}")


def product_user_daily_any(feed_rows: DataFrame, message_rows: DataFrame) -> DataFrame:
    """User-days active on the feed or the messenger, attributes ignored, counts zero-filled."""
    feed = feed_rows.groupBy(event_date().alias("date"), "user_id").agg(views().alias("views"), likes().alias("likes"))
    messenger = messenger_user_daily(message_rows)
    joined = feed.join(messenger, ["date", "user_id"], "full")
    counts = ["views", "likes", *MESSENGER_COUNTS]
    return joined.select(
        "date",
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    ).withColumn("ctr", ratio("likes", "views"))


def product_day_kpis(user_daily: DataFrame, as_of: TimeLike) -> DataFrame:
    """One row for yesterday: DAU, views, likes, pooled CTR and messages sent; zeros without rows."""
    rows = user_daily.where(F.col("date") == day_literal(yesterday(as_of)))
    return rows.agg(
        F.count_distinct("user_id").alias("dau"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"),
        F.coalesce(F.sum("likes"), F.lit(0)).cast("long").alias("likes"),
        F.coalesce(F.sum("messages_sent"), F.lit(0)).cast("long").alias("messages_sent"),
    ).select("dau", "views", "likes", ratio("likes", "views").alias("ctr"), "messages_sent")


def product_daily_kpis(user_daily: DataFrame) -> DataFrame:
    """Per date: DAU, totals, summed contact counts (not distinct), CTR and per-user rates."""
    return (
        user_daily.groupBy("date")
        .agg(
            F.count_distinct("user_id").alias("dau"),
            *[F.sum(c).cast("long").alias(c) for c in ["views", "likes", "messages_sent", "users_received", "users_sent"]],
        )
        .select(
            "date",
            "dau",
            "views",
            "likes",
            "messages_sent",
            "users_received",
            "users_sent",
            ratio("likes", "views").alias("ctr"),
            ratio("views", "dau").alias("views_per_user"),
            ratio("likes", "dau").alias("likes_per_user"),
            ratio("messages_sent", "dau").alias("messages_per_user"),
        )
    )


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 0..k-1; the sort is a distributed top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def top_users(user_daily: DataFrame, k: int = 30) -> DataFrame:
    """Users ranked by the mean of their daily CTRs (NULL last, ties by user ID), with summed counts.

    Means are compared to twelve places, as the order of summing changes the last ones.
    """
    per_user = user_daily.groupBy("user_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["views", "likes", "messages_sent", "users_received", "users_sent"]],
        F.avg("ctr").alias("ctr"),
    )
    ranked = _ranked(per_user, [F.round("ctr", 12).desc_nulls_last(), F.col("user_id").asc()], k)
    return ranked.select("rank", "user_id", "views", "likes", "messages_sent", "users_received", "users_sent", "ctr")


def top_posts(posts: DataFrame, k: int = 30) -> DataFrame:
    """Posts ranked by likes (ties by post ID) with coverage, views, likes and CTR."""
    ranked = _ranked(posts, [F.col("likes").desc(), F.col("post_id").asc()], k)
    return ranked.select("rank", "post_id", "coverage", "views", "likes", ratio("likes", "views").alias("ctr"))


SLOT_COLUMNS = ["slot", "date", "hm", "feed_users", "views", "likes", "ctr", "messenger_users", "messages_sent", "messages_received"]


def product_slots(feed_slots: DataFrame, messenger_slots: DataFrame, how: str = "inner") -> DataFrame:
    """Feed and messenger slot metrics side by side.

    ``how='inner'`` keeps slots present in both with a defined CTR; ``'outer'``
    keeps every slot with activity in either service, counts zero-filled.
    """
    feed = feed_slots.select("slot", F.col("users").alias("feed_users"), "views", "likes")
    msg = messenger_slots.select("slot", F.col("users").alias("messenger_users"), "messages_sent", "messages_received")
    if how == "inner":
        joined = feed.join(msg, "slot", "inner").where(F.col("views") > 0)
    elif how in ("outer", "full"):
        joined = feed.join(msg, "slot", "full")
    else:
        raise ValueError(f"unsupported join type {how!r}")
    counts = ["feed_users", "views", "likes", "messenger_users", "messages_sent", "messages_received"]
    filled = joined.select("slot", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    return filled.select(
        "slot",
        F.to_date("slot").alias("date"),
        hour_minute("slot").alias("hm"),
        "feed_users",
        "views",
        "likes",
        ratio("likes", "views").alias("ctr"),
        "messenger_users",
        "messages_sent",
        "messages_received",
    )


def with_silent_slots(slots: DataFrame, start: TimeLike, end: TimeLike, minutes: int = 15) -> DataFrame:
    """A row for every slot from ``start`` up to ``end``; a slot without activity counts 0 and has no CTR."""
    count = int((to_datetime(end) - to_datetime(start)).total_seconds() // (minutes * 60))
    step = F.make_dt_interval(mins=(F.col("id") * minutes).cast("int"))
    calendar = slots.sparkSession.range(0, count, 1, 1).select((ntz(start) + step).alias("slot"))
    counts = ["feed_users", "views", "likes", "messenger_users", "messages_sent", "messages_received"]
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in counts}
    out = calendar.join(slots, "slot", "left").withColumns({**filled, "date": F.to_date("slot"), "hm": hour_minute("slot")})
    return out.select(*SLOT_COLUMNS)
