"""Messenger metrics: messages sent and received per day, user and slot.

Each message row is a directed edge from ``user_id`` to ``receiver_id``; only
degrees are computed.  Both sides are aggregated before any join, so a join
never sees more than one row per (period, user).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, day_literal, event_date, hour_minute, ratio, slot_start, wall_clock_micros
from feedlens.operators.periods import between_dates, closed_slots, day_bounds
from feedlens.operators.ranks import exact_quantiles

#: Registers of a distinct-count sketch as a power of two: about 2% standard error for large sets.
SKETCH_LOG2_SIZE = 12

SENT_KEYS = ["date", "user_id", "gender", "age", "os"]


def messages_sent_daily(messages: DataFrame) -> DataFrame:
    """Messages sent and distinct non-NULL recipients per (date, sender, gender, age, os)."""
    return messages.groupBy(event_date().alias("date"), "user_id", "gender", "age", "os").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    )


def messages_received_daily(messages: DataFrame) -> DataFrame:
    """Messages received and distinct senders per (date, receiver); sender attributes play no part."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(event_date().alias("date"), "receiver_id")
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )


def approximate_distinct(column: str) -> Column:
    """Distinct values by a sketch that stores small sets as they are, so a handful is counted exactly."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_LOG2_SIZE)))


def _sent_per_user_day(messages: DataFrame, approx: bool = False) -> DataFrame:
    distinct = approximate_distinct if approx else F.count_distinct
    return messages.groupBy(event_date().alias("date"), "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), distinct("receiver_id").alias("users_sent")
    )


def _received_per_user_day(messages: DataFrame, approx: bool = False) -> DataFrame:
    distinct = approximate_distinct if approx else F.count_distinct
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(event_date().alias("date"), F.col("receiver_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"), distinct("user_id").alias("users_received"))
    )


MESSENGER_COUNTS = ["messages_sent", "users_sent", "messages_received", "users_received"]


def messenger_user_daily(messages: DataFrame, approx: bool = False, join_on: str = "period_user") -> DataFrame:
    """Per (date, user): messages sent and received, distinct recipients and senders.

    Sent and received activity are joined on date and user, so counts never
    pair across days.  ``join_on='user'`` returns the join on user alone
    (:func:`messenger_user_daily_by_user`) instead.  ``approx=True`` replaces the distinct counts by
    estimates from :func:`approximate_distinct`.
    """
    if join_on == "user":
        return messenger_user_daily_by_user(messages)
    if join_on != "period_user":
        raise ValueError(f"join_on must be 'period_user' or 'user', not {join_on!r}")
    sent = _sent_per_user_day(messages, approx)
    received = _received_per_user_day(messages, approx)
    joined = sent.join(received, ["date", "user_id"], "full")
    return joined.select(
        "date", "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MESSENGER_COUNTS]
    )


def messenger_user_daily_by_user(messages: DataFrame) -> DataFrame:
    """The join of sent and received groups on user alone, kept to compare with the dated join.

    Every sent group (date, user, gender, age, os) pairs with every received
    group (date, receiver, sender gender, age, os) of the same user, whatever
    the dates, so sums inflate.  A sent group without any received group keeps
    one row with zero received counts.  It is an inner join plus an anti join
    rather than one outer join, so adaptive execution can split a hot user on
    either side.
    """
    sent = messages_sent_daily(messages)
    received = (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(event_date().alias("r_date"), F.col("receiver_id").alias("user_id"), "gender", "age", "os")
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
        .select("user_id", "messages_received", "users_received")
    )
    matched = sent.join(received, "user_id", "inner")
    receivers = received.select("user_id").distinct()
    unmatched = sent.join(receivers, "user_id", "left_anti").select(
        *sent.columns, F.lit(0).cast("long").alias("messages_received"), F.lit(0).cast("long").alias("users_received")
    )
    cols = SENT_KEYS + ["messages_sent", "users_sent", "messages_received", "users_received"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def messenger_user_slots(
    messages: DataFrame, as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None, join_on: str = "period_user"
) -> DataFrame:
    """Per closed slot and user: messages sent and received, distinct recipients and senders.

    Sent and received activity are joined on slot and user, the slot-level form
    of :func:`messenger_user_daily`.  ``join_on='user'`` pairs every sent slot
    group with every received slot group of the same user, whatever the slots
    (inner join plus anti join, so a hot user can be split), keeping the sent
    slot and zero received counts when there is none.
    """
    rows = closed_slots(messages, as_of, minutes, since).withColumn("slot", slot_start("time", minutes))
    sent = rows.groupBy("slot", "user_id").agg(
        F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")
    )
    received = (
        rows.where(F.col("receiver_id").isNotNull())
        .groupBy("slot", F.col("receiver_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received"))
    )
    if join_on == "user":
        pairs = sent.join(received.drop("slot"), "user_id", "inner")
        alone = sent.join(received.select("user_id").distinct(), "user_id", "left_anti")
        joined = pairs.unionByName(alone, allowMissingColumns=True)
    elif join_on == "period_user":
        joined = sent.join(received, ["slot", "user_id"], "full")
    else:
        raise ValueError(f"join_on must be 'period_user' or 'user', not {join_on!r}")
    return joined.select(
        "slot", "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in MESSENGER_COUNTS]
    )


def messenger_slots(messages: DataFrame, as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None) -> DataFrame:
    """Per closed slot: distinct participants (senders and receivers), messages sent and received."""
    rows = closed_slots(messages, as_of, minutes, since)
    return slot_participants(rows, minutes)


def slot_participants(rows: DataFrame, minutes: int = 15) -> DataFrame:
    """Slot-level messenger counts in one pass: each message yields a sender and a receiver entry."""
    has_receiver = F.col("receiver_id").isNotNull().cast("int")
    entries = rows.select(
        slot_start("time", minutes).alias("slot"),
        F.explode(
            F.array(
                F.struct(F.col("user_id").alias("uid"), F.lit(1).alias("sent"), has_receiver.alias("received")),
                F.struct(F.col("receiver_id").alias("uid"), F.lit(0).alias("sent"), F.lit(0).alias("received")),
            )
        ).alias("e"),
    )
    return (
        entries.groupBy("slot")
        .agg(
            F.count_distinct("e.uid").alias("users"),
            F.sum("e.sent").cast("long").alias("messages_sent"),
            F.sum("e.received").cast("long").alias("messages_received"),
        )
        .select("slot", F.to_date("slot").alias("date"), hour_minute("slot").alias("hm"), "users", "messages_sent", "messages_received")
    )


def messenger_slots_by_user(messages: DataFrame, as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None) -> DataFrame:
    """Slot counts under a join of sent and received slot groups on the user alone, kept for comparison.

    Each sent group (slot, sender) pairs with every received group of the same user, whatever the
    slots, or with none, and counts once for each pair.  The pairs are never built: a user's
    number of received groups and their sum give the same totals.
    """
    rows = closed_slots(messages, as_of, minutes, since).withColumn("slot", slot_start("time", minutes))
    sent = rows.groupBy("slot", "user_id").agg(F.count(F.lit(1)).alias("sent"))
    groups = rows.where(F.col("receiver_id").isNotNull()).groupBy("slot", F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("received"))
    received = groups.groupBy("user_id").agg(F.count(F.lit(1)).alias("pairs"), F.sum("received").alias("received"))
    return (
        sent.join(received, "user_id", "left")
        .groupBy("slot")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum(F.col("sent") * F.coalesce("pairs", F.lit(1))).alias("messages_sent"),
            F.sum(F.coalesce("received", F.lit(0))).alias("messages_received"),
        )
        .select("slot", F.to_date("slot").alias("date"), hour_minute("slot").alias("hm"), "users", "messages_sent", "messages_received")
    )


def message_replies(messages: DataFrame, start: TimeLike, end: TimeLike, hours: int = 24) -> DataFrame:
    """Per day: messages, how many were answered within ``hours``, and the median wait in minutes.

    An answer is the receiver's next message to the sender; one answer may serve several
    messages.  Rows with the same sender, receiver and time are one message.  Messages without a
    known receiver, and those to oneself, don't count.
    """
    _, last = day_bounds(start, end)
    limit = hours * 3_600_000_000
    known = messages.where((F.col("receiver_id") != F.col("user_id")) & (F.col("user_id") != 0) & (F.col("receiver_id") != 0))
    known = between_dates(known, start, last + dt.timedelta(hours=hours)).select("user_id", "receiver_id", "time").distinct()
    pair = [F.least("user_id", "receiver_id").alias("low"), F.greatest("user_id", "receiver_id").alias("high")]
    sent = known.select(*pair, (F.col("user_id") < F.col("receiver_id")).alias("up"), wall_clock_micros("time").alias("at"), event_date().alias("date"))
    # Running backwards in time, so that each row sees the earliest later message of either direction.
    later = Window.partitionBy("low", "high").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("up"), F.min(F.when(~F.col("up"), F.col("at"))).over(later)).otherwise(F.min(F.when(F.col("up"), F.col("at"))).over(later))
    wait = answer - F.col("at")
    rows = sent.withColumn("wait", F.when(wait <= limit, wait / 60_000_000)).where(F.col("date") <= day_literal(end))
    counts = rows.groupBy("date").agg(F.count(F.lit(1)).alias("messages"), F.count("wait").alias("answered"))
    medians = exact_quantiles(rows, "wait", ["date"], {"median_minutes": 0.5}).select("date", "median_minutes")
    out = counts.join(medians, "date", "left")
    return out.select("date", "messages", "answered", (ratio("answered", "messages") * 100).alias("answered_pct"), "median_minutes")
