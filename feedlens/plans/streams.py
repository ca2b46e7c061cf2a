"""Streaming jobs over a data folder: the slot stream and the live alert stream.

Both resume from their checkpoints, so calling a job again processes only
data that arrived since the last call.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.columns import TimeLike
from feedlens.plans.alerts import SCORES_SCHEMA
from feedlens.plans.config import SEED, SERIES_START, STREAM_UNTIL
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import read_partitions
from feedlens.sources.tables import FEED, MESSAGES
from feedlens.streaming.alerts import run_alert_stream
from feedlens.streaming.slots import read_slot_table, run_slot_stream

STREAM_SLOTS_SQL = """
WITH e AS (
  SELECT time, insert_time, user_id AS uid, 1 AS on_feed, CAST(action = 'view' AS INT) AS views,
         CAST(action = 'like' AS INT) AS likes, 0 AS on_messenger, 0 AS sent, 0 AS received
  FROM feed_actions
  UNION ALL
  SELECT time, insert_time, user_id, 0, 0, 0, 1, 1, CAST(reciever_id IS NOT NULL AS INT) FROM message_actions
  UNION ALL
  SELECT time, insert_time, reciever_id, 0, 0, 0, 1, 0, 0 FROM message_actions WHERE reciever_id IS NOT NULL
), s AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, * FROM e
), c AS (
  SELECT * FROM s
  WHERE slot >= TIMESTAMP '2026-02-02 00:00:00' AND slot + INTERVAL '15 minutes' <= TIMESTAMP '2026-03-08 23:00:00'
    AND insert_time <= slot + INTERVAL '30 minutes'
), u AS (
  SELECT slot, uid, max(on_feed) AS on_feed, sum(views) AS views, sum(likes) AS likes,
         max(on_messenger) AS on_messenger, sum(sent) AS sent, sum(received) AS received
  FROM c GROUP BY slot, uid
)
SELECT slot, CAST(sum(on_feed) AS BIGINT) AS feed_users, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(on_messenger) AS BIGINT) AS messenger_users,
       CAST(sum(sent) AS BIGINT) AS messages_sent, CAST(sum(received) AS BIGINT) AS messages_received
FROM u GROUP BY slot
"""


#: Files that a micro-batch reads from each log, so that a first run over years of logs stays bounded.
BATCH_FILES = 500

#: Raise this when a change to the streams makes stored state or sink tables unusable.
LAYOUT_VERSION = 4


def stream_layout(*parts: object) -> str:
    """The folder name of a stream's sinks and progress, from the layout version and its parameters."""
    return f"v{LAYOUT_VERSION}-{hashlib.sha1(repr(parts).encode()).hexdigest()[:10]}"


def start_slots(
    ws: Workspace, since: TimeLike, until: TimeLike | None, lateness: str, watermark_delay: str, trigger: dict | None, max_files: int | None, wait: bool
) -> tuple[str, StreamingQuery]:
    """Start the slot stream over the folder's logs; its slot table and the query."""
    layout = stream_layout(since, until, lateness, watermark_delay)
    table = ws.out("stream", layout, "slots")
    query = run_slot_stream(
        ws.spark, ws.tables.stream_path(FEED), ws.tables.stream_path(MESSAGES), table, ws.checkpoint(layout, "stream_slots"),
        since, lateness, watermark_delay, trigger, max_files, wait, until,
    )
    return table, query


def stream_slots(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike = SERIES_START,
    until: TimeLike | None = STREAM_UNTIL,
    lateness: str = "15 minutes",
    watermark_delay: str = "35 minutes",
    trigger: dict | None = None,
    max_files: int | None = BATCH_FILES,
) -> DataFrame:
    """Run the slot stream over the folder's logs and return the slot table it appended to.

    ``until=None`` keeps a live stream going.  ``max_files`` bounds the files that a
    micro-batch reads from each log, oldest first.  Pass None if a log's files were rewritten out of
    arrival order, as late rows would else be lost.
    """
    table, _ = start_slots(Workspace(spark, data_dir), since, until, lateness, watermark_delay, trigger, max_files, True)
    return read_slot_table(spark, table)


def start_alerts(
    spark: SparkSession,
    data_dir: str,
    since: TimeLike = SERIES_START,
    until: TimeLike | None = STREAM_UNTIL,
    n: int = 20,
    trees: int = 10,
    seed: int = SEED,
    threshold: float = 0.5,
    trigger: dict | None = None,
    max_files: int | None = BATCH_FILES,
) -> tuple[str, list[StreamingQuery]]:
    """Start the slot stream and the scoring of its slots; the table of scores and both queries.

    With a trigger that ends (the default), the slots are complete before scoring starts.
    With ``{"processingTime": "15 minutes"}`` both run side by side until stopped.
    """
    ws = Workspace(spark, data_dir)
    ends = not trigger or bool({"availableNow", "once"} & set(trigger))
    table, slots = start_slots(ws, since, until, "15 minutes", "35 minutes", trigger, max_files, ends)
    layout = stream_layout(since, until, n, trees, seed, threshold)
    scores = ws.out("stream", layout, "scores")
    alerts = run_alert_stream(
        spark, table, ws.out("stream", layout, "slot_store"), scores, ws.out("stream", layout, "alert_outbox"),
        ws.checkpoint(layout, "stream_alerts"), n, trees, seed, trigger, ends, threshold,
    )
    return scores, [slots, alerts]


def stream_alerts(spark: SparkSession, data_dir: str, **options: object) -> DataFrame:
    """Score each newly closed slot live and return the stored scores; ``options`` are those of ``start_alerts``.

    With a trigger that never ends, this returns once either stream is stopped, and stops the other.
    """
    scores, queries = start_alerts(spark, data_dir, **options)
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(10)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
    return read_partitions(spark, scores, SCORES_SCHEMA)
