"""Streaming slot metrics of both logs, each slot emitted once when it closes.

Both logs become one stream of participant entries (a feed row, a message's
sender, a message's receiver).  Each log has its own event-time watermark and the
slower one closes slots, so a log that lands later than the other loses nothing;
slots wait until both logs have moved on.  A row counts only if it arrived (``insert_time``)
no later than ``lateness`` after its slot ended; that rule is applied to each
row, so the result does not depend on how arrivals are cut into micro-batches.
Distinct users per slot come from two chained window aggregations: first the sets of users
of each slot and part of all users, then their sizes per slot; both hold state only for slots
still open.  A set takes a few bytes of state for each user, where a row would take hundreds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import TimeLike, instant_wall_clock, is_like, is_view, ntz, wall_clock_instant
from feedlens.sources import schemas
from feedlens.sources.logs import check_schema

#: Parts that a slot's users are dealt into, so that no task holds all users of a slot.
USER_PARTS = 64

SLOT_TABLE = T.StructType(
    [
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("feed_users", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messenger_users", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("messages_received", T.LongType()),
    ]
)


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream of a log with its declared schema; a log that lacks a column is refused."""
    try:
        check_schema(spark.read.parquet(path).schema, schema, path)
    except AnalysisException as problem:
        # Nothing has landed yet.
        if problem.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _entries(feed: DataFrame, messages: DataFrame, watermark_delay: str) -> DataFrame:
    zero = F.lit(0)
    feed_rows = feed.select(
        wall_clock_instant("time").alias("ts"),
        wall_clock_instant("insert_time").alias("arrived"),
        F.col("user_id").alias("uid"),
        F.lit(1).alias("on_feed"),
        is_view().cast("int").alias("views"),
        is_like().cast("int").alias("likes"),
        zero.alias("on_messenger"),
        zero.alias("sent"),
        zero.alias("received"),
    )
    receiver = "reciever_id" if "reciever_id" in messages.columns else "receiver_id"
    has_receiver = F.col(receiver).isNotNull()
    message_rows = messages.select(
        wall_clock_instant("time").alias("ts"),
        wall_clock_instant("insert_time").alias("arrived"),
        F.explode(
            F.array(
                F.struct(F.col("user_id").alias("uid"), F.lit(1).alias("sent"), has_receiver.cast("int").alias("received")),
                F.struct(F.col(receiver).alias("uid"), zero.alias("sent"), zero.alias("received")),
            )
        ).alias("e"),
    ).where(F.col("e.uid").isNotNull()).select(
        "ts", "arrived", F.col("e.uid").alias("uid"), zero.alias("on_feed"), zero.alias("views"), zero.alias("likes"),
        F.lit(1).alias("on_messenger"), F.col("e.sent").alias("sent"), F.col("e.received").alias("received"),
    )
    return feed_rows.withWatermark("ts", watermark_delay).unionByName(message_rows.withWatermark("ts", watermark_delay))


def slot_stream(
    feed: DataFrame,
    messages: DataFrame,
    since: TimeLike,
    lateness: str = "15 minutes",
    watermark_delay: str = "35 minutes",
    minutes: int = 15,
    until: TimeLike | None = None,
) -> DataFrame:
    """Per closed slot: feed users, views, likes, messenger users, messages sent and received.

    ``feed`` and ``messages`` may be streaming or batch DataFrames of the logs;
    on a stream the output runs in append mode.  Slots start at ``since`` or later and, if
    ``until`` is given, end by then.  ``watermark_delay`` must exceed a slot's length plus ``lateness``.
    """
    width = f"{minutes} minutes"
    entries = _entries(feed, messages, watermark_delay)
    entries = entries.where(F.col("ts") >= wall_clock_instant(ntz(since)))
    slotted = entries.select("*", F.window("ts", width).alias("w"))
    if until is not None:
        slotted = slotted.where(F.col("w.end") <= wall_clock_instant(ntz(until)))
    counted = slotted.where(F.col("arrived") <= F.col("w.end") + F.expr(f"INTERVAL {lateness}"))
    seen = lambda flag: F.collect_set(F.when(F.col(flag) == 1, F.col("uid")))
    # Rows are sorted by these keys; one number that tells slots and parts apart is much faster to compare than a window.
    part = F.unix_micros("w.start") + F.pmod(F.xxhash64("uid"), F.lit(USER_PARTS))
    per_part = counted.groupBy(part.alias("part"), "w").agg(
        seen("on_feed").alias("feed_ids"),
        # A set leaves out NULL, which counts as one user.
        F.max(F.when(F.col("uid").isNull(), F.col("on_feed")).otherwise(0)).alias("unnamed"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        seen("on_messenger").alias("messenger_ids"),
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
    )
    per_slot = per_part.groupBy("w").agg(
        F.sum(F.size("feed_ids") + F.col("unnamed")).cast("long").alias("feed_users"),
        F.sum("views").cast("long").alias("views"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum(F.size("messenger_ids")).cast("long").alias("messenger_users"),
        F.sum("sent").cast("long").alias("messages_sent"),
        F.sum("received").cast("long").alias("messages_received"),
    )
    return per_slot.select(instant_wall_clock(F.col("w.start")).alias("slot"), *SLOT_TABLE.fieldNames()[1:])


def run_slot_stream(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    slot_table: str,
    checkpoint: str,
    since: TimeLike,
    lateness: str = "15 minutes",
    watermark_delay: str = "35 minutes",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    wait: bool = True,
    until: TimeLike | None = None,
):
    """Start (or resume) the slot stream from two log folders into a parquet slot table.

    Progress lives in ``checkpoint``; the file sink commits each micro-batch
    once, so a restart neither repeats nor loses slots.  ``trigger`` defaults
    to processing what is available and stopping; pass
    ``{"processingTime": "15 minutes"}`` to run continuously.
    """
    feed = read_log_stream(spark, feed_path, schemas.FEED_LOG, max_files_per_trigger)
    messages = read_log_stream(spark, messages_path, schemas.MESSAGE_LOG, max_files_per_trigger)
    slots = slot_stream(feed, messages, since, lateness, watermark_delay, until=until)
    writer = (
        slots.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", slot_table)
        .trigger(**(trigger or {"availableNow": True}))
    )
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def read_slot_table(spark: SparkSession, slot_table: str) -> DataFrame:
    """The committed rows of a slot table written by the slot stream."""
    return spark.read.schema(SLOT_TABLE).parquet(slot_table)
