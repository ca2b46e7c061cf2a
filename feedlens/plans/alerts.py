"""Alerting jobs: slot metrics of both services, anomaly scores and alert publication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import TimeLike, floor_to_slot, ntz, to_datetime
from feedlens.operators import anomaly, audience
from feedlens.operators import feed as feed_ops
from feedlens.operators import messenger as msg_ops
from feedlens.operators import product as product_ops
from feedlens.operators.periods import closed_slot_bounds
from feedlens.plans.config import REPORT_AS_OF, SEED, SERIES_START
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import csv_body, publish_run, read_partitions, upsert_by_slot, write_partitions

MESSENGER_SLOTS_SQL = """
WITH m AS (SELECT * FROM message_actions
           WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'),
p AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, user_id AS uid FROM m
      UNION ALL
      SELECT time_bucket(INTERVAL '15 minutes', time), reciever_id FROM m WHERE reciever_id IS NOT NULL),
u AS (SELECT slot, count(DISTINCT uid) AS users FROM p GROUP BY slot),
c AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, count(*) AS messages_sent,
             count(reciever_id) AS messages_received FROM m GROUP BY 1)
SELECT c.slot, CAST(c.slot AS DATE) AS date, strftime(c.slot, '%H:%M') AS hm, CAST(u.users AS BIGINT) AS users,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(messages_received AS BIGINT) AS messages_received
FROM c JOIN u ON c.slot = u.slot
"""


def messenger_slots(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, minutes: int = 15) -> DataFrame:
    """Messenger participants, messages sent and received per closed slot since yesterday."""
    return msg_ops.messenger_slots(Workspace(spark, data_dir).messages(), as_of, minutes)


MESSENGER_SLOTS_BY_USER_SQL = """
WITH m AS (SELECT *, time_bucket(INTERVAL '15 minutes', time) AS slot FROM message_actions
           WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'),
s AS (SELECT slot, user_id, count(*) AS sent FROM m GROUP BY ALL),
r AS (SELECT slot, reciever_id, count(*) AS received FROM m WHERE reciever_id IS NOT NULL GROUP BY ALL)
SELECT s.slot, CAST(s.slot AS DATE) AS date, strftime(s.slot, '%H:%M') AS hm, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(sent) AS BIGINT) AS messages_sent, CAST(coalesce(sum(received), 0) AS BIGINT) AS messages_received
FROM s LEFT JOIN r ON s.user_id = r.reciever_id
GROUP BY s.slot
"""


def messenger_slots_by_user(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, minutes: int = 15) -> DataFrame:
    """Messenger slots under the join on user alone, to show how it inflates the sums of ``messenger_slots``."""
    return msg_ops.messenger_slots_by_user(Workspace(spark, data_dir).messages(), as_of, minutes)


MESSENGER_USER_SLOTS_SQL = """
WITH m AS (SELECT * FROM message_actions
           WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'),
s AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, user_id,
             count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent FROM m GROUP BY 1, 2),
r AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, reciever_id AS user_id,
             count(*) AS messages_received, count(DISTINCT user_id) AS users_received
      FROM m WHERE reciever_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.slot, r.slot) AS slot, coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM s FULL JOIN r ON s.slot = r.slot AND s.user_id = r.user_id
"""


def messenger_user_slots(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, minutes: int = 15) -> DataFrame:
    """Messages sent and received per closed slot and user since yesterday, joined on slot and user."""
    return msg_ops.messenger_user_slots(Workspace(spark, data_dir).messages(), as_of, minutes)


PRODUCT_SLOTS_OUTER_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, count(DISTINCT user_id) AS feed_users,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
  GROUP BY 1
), m AS (
  SELECT * FROM message_actions WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
), p AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, user_id AS uid FROM m
  UNION ALL SELECT time_bucket(INTERVAL '15 minutes', time), reciever_id FROM m WHERE reciever_id IS NOT NULL
), mu AS (SELECT slot, count(DISTINCT uid) AS messenger_users FROM p GROUP BY slot),
mc AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, count(*) AS messages_sent, count(reciever_id) AS messages_received
       FROM m GROUP BY 1),
ms AS (SELECT mc.slot, messenger_users, messages_sent, messages_received FROM mc JOIN mu ON mc.slot = mu.slot),
j AS (SELECT coalesce(f.slot, ms.slot) AS slot, coalesce(feed_users, 0) AS feed_users, coalesce(views, 0) AS views,
             coalesce(likes, 0) AS likes, coalesce(messenger_users, 0) AS messenger_users,
             coalesce(messages_sent, 0) AS messages_sent, coalesce(messages_received, 0) AS messages_received
      FROM f FULL JOIN ms ON f.slot = ms.slot)
SELECT slot, CAST(slot AS DATE) AS date, strftime(slot, '%H:%M') AS hm,
       CAST(feed_users AS BIGINT) AS feed_users, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes::DOUBLE / NULLIF(views, 0) AS ctr, CAST(messenger_users AS BIGINT) AS messenger_users,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(messages_received AS BIGINT) AS messages_received
FROM j
"""

def build_product_slots(ws: Workspace, as_of: TimeLike, how: str = "inner", since: TimeLike | None = None, minutes: int = 15) -> DataFrame:
    """Feed and messenger slot metrics side by side from ``since`` (yesterday 00:00) to the open slot."""
    feed = feed_ops.feed_slots(ws.feed(), as_of, minutes, since)
    messages = msg_ops.messenger_slots(ws.messages(), as_of, minutes, since)
    return product_ops.product_slots(feed, messages, how)


PRODUCT_SLOTS_SQL = """
WITH f AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, count(DISTINCT user_id) AS feed_users,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
  GROUP BY 1
), m AS (
  SELECT * FROM message_actions WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
), p AS (
  SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, user_id AS uid FROM m
  UNION ALL SELECT time_bucket(INTERVAL '15 minutes', time), reciever_id FROM m WHERE reciever_id IS NOT NULL
), mu AS (SELECT slot, count(DISTINCT uid) AS messenger_users FROM p GROUP BY slot),
mc AS (SELECT time_bucket(INTERVAL '15 minutes', time) AS slot, count(*) AS messages_sent, count(reciever_id) AS messages_received
       FROM m GROUP BY 1)
SELECT f.slot, CAST(f.slot AS DATE) AS date, strftime(f.slot, '%H:%M') AS hm,
       CAST(feed_users AS BIGINT) AS feed_users, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes::DOUBLE / views AS ctr, CAST(messenger_users AS BIGINT) AS messenger_users,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(messages_received AS BIGINT) AS messages_received
FROM f JOIN mc ON f.slot = mc.slot JOIN mu ON f.slot = mu.slot
WHERE views > 0
"""


SLOT_DEVIATION_SQL = f"""
WITH s AS ({PRODUCT_SLOTS_SQL.strip()}),
l AS (
  SELECT 'users' AS metric, slot, feed_users::DOUBLE AS value FROM s
  UNION ALL SELECT 'views', slot, views::DOUBLE FROM s
  UNION ALL SELECT 'likes', slot, likes::DOUBLE FROM s
  UNION ALL SELECT 'ctr', slot, ctr FROM s
  UNION ALL SELECT 'messages_sent', slot, messages_sent::DOUBLE FROM s
  UNION ALL SELECT 'messages_received', slot, messages_received::DOUBLE FROM s
), p AS (SELECT *, lag(value) OVER (PARTITION BY metric ORDER BY slot) AS previous_value FROM l)
SELECT metric, slot, value, previous_value,
       CASE WHEN previous_value IS NULL THEN NULL WHEN previous_value = 0 THEN 0.0
            ELSE abs(value - previous_value) / previous_value * 100 END AS deviation
FROM p
"""


def product_slots(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Slots present in both services with a defined CTR, metrics side by side."""
    return build_product_slots(Workspace(spark, data_dir), as_of, "inner")


def product_slots_outer(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Slots with activity in either service, counts zero-filled."""
    return build_product_slots(Workspace(spark, data_dir), as_of, "outer")


SCORES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("slot", T.TimestampNTZType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_alert", T.BooleanType()),
    ]
)


def history_start(ws: Workspace, since: dt.datetime, first: dt.datetime, slots: int) -> dt.datetime:
    """From when to read so that ``slots`` slots with both services lie before ``since``, if there are as many after ``first``."""
    days = 1
    while (start := since - dt.timedelta(days=days)) > first:
        if build_product_slots(ws, since, "inner", start).count() >= slots:
            return start
        days *= 4
    return min(first, since)


def slot_scores(ws: Workspace, as_of: TimeLike, since: TimeLike, series_start: TimeLike, n: int, trees: int, seed: int, threshold: float) -> DataFrame:
    """Scores of every metric and slot from ``since`` to ``as_of``, each against the slots before it."""
    since = floor_to_slot(since)
    series = anomaly.metric_series(build_product_slots(ws, as_of, "inner", history_start(ws, since, to_datetime(series_start), n - 1)))
    return anomaly.isolation_scores(series, n, trees, threshold, seed).where(F.col("slot") >= ntz(since))


def anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, since: TimeLike = SERIES_START, n: int = 20, trees: int = 10, seed: int = SEED,
    threshold: float = 0.5, series_start: TimeLike = SERIES_START,
) -> DataFrame:
    """Backfill isolation-forest scores and flags for every slot and metric from ``since`` to ``as_of``.

    Slots are scored against those before them, back to ``series_start``, whatever ``since`` is.
    So a rerun replaces the scores of the slots it covers by equal or better informed ones, and
    those of other slots stay.
    """
    ws = Workspace(spark, data_dir)
    scores = slot_scores(ws, as_of, since, series_start, n, trees, seed, threshold)
    upsert_by_slot(spark, scores, ws.out("slot_scores"), ["metric", "slot"])
    return read_partitions(spark, ws.out("slot_scores"), SCORES_SCHEMA).where(
        (F.col("slot") >= ntz(since)) & (F.col("slot") < ntz(as_of))
    )


#: Alert thresholds compared by default, from the usual one up.
REVIEWED_THRESHOLDS = ("0.50", "0.55", "0.60", "0.65", "0.70", "0.75", "0.80")


def alert_threshold_review(
    spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, since: TimeLike = SERIES_START, n: int = 20, trees: int = 10, seed: int = SEED,
    thresholds: Sequence[str] = REVIEWED_THRESHOLDS,
) -> DataFrame:
    """How many past slots each alert threshold would have flagged, to choose one that doesn't flood the chat."""
    return anomaly.threshold_review(slot_scores(Workspace(spark, data_dir), as_of, since, since, n, trees, seed, 0.5), thresholds)


def slot_deviation(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Percent change of each slot metric from the previous slot row."""
    series = anomaly.metric_series(build_product_slots(Workspace(spark, data_dir), as_of))
    return anomaly.deviation(series).select("metric", "slot", "value", "previous_value", "deviation")


def alert_parts(series: DataFrame, alerts: DataFrame, report: str, as_of: TimeLike) -> DataFrame:
    """Outbox parts of each flagged metric: its message text, then its recent points as CSV."""
    order = F.create_map(*[x for i, (m, _) in enumerate(anomaly.SLOT_METRICS) for x in (F.lit(m), F.lit(i))])
    texts = anomaly.alert_messages(alerts).select(
        F.lit(report).alias("report"), ntz(as_of).alias("as_of"), (order[F.col("metric")] * 2).alias("seq"),
        F.lit("text").alias("kind"), F.col("metric").alias("name"), F.col("text").alias("body"),
    )
    points = anomaly.alert_context(series, alerts)
    tables = csv_body(points.select("metric", "slot", "position", "value"), ["position"], ["metric"]).select(
        F.lit(report).alias("report"), ntz(as_of).alias("as_of"), (order[F.col("metric")] * 2 + 1).alias("seq"),
        F.lit("table").alias("kind"), F.concat(F.col("metric"), F.lit("_recent")).alias("name"), "body",
    )
    return texts.unionByName(tables)


def check_latest_slot(
    ws: Workspace, slots: DataFrame, report: str, checks: str, as_of: TimeLike, n: int, trees: int, seed: int, threshold: float
) -> DataFrame:
    """Score the latest slot of each metric, publish what is flagged, and store the check by run.

    A rerun for the same ``as_of`` replaces both, also when it flags nothing.
    """
    series = anomaly.metric_series(slots).persist()
    alerts = anomaly.series_alerts(series, True, n, trees, threshold, seed).persist()
    try:
        publish_run(alert_parts(series, alerts, report, as_of), ws.out("outbox"), report, as_of)
        run = to_datetime(as_of).strftime("%Y-%m-%dT%H-%M-%S")
        write_partitions(alerts.withColumn("run", F.lit(run)), ws.out(checks), ["run"])
    finally:
        alerts.unpersist()
        series.unpersist()
    stored = ws.spark.read.option("basePath", ws.out(checks)).parquet(ws.out(checks, f"run={run}"))
    return stored.select("metric", "slot", "value", "previous_value", "deviation", "score", "is_alert")


def alert_report(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, n: int = 20, trees: int = 10, seed: int = SEED, threshold: float = 0.5, how: str = "inner") -> DataFrame:
    """Check the latest closed slot of six metrics; publish a message and context per flagged metric.

    The outbox partition (``alerts``, as_of) receives, for each flagged metric,
    its message text and its recent points as CSV, and is empty when no metric
    is flagged.  The check itself is stored per run and replaced on rerun.  With
    ``how="outer"``, a slot that lacks one service counts as 0 there.
    """
    ws = Workspace(spark, data_dir)
    return check_latest_slot(ws, build_product_slots(ws, as_of, how), "alerts", "alert_checks", as_of, n, trees, seed, threshold)


def outage_alert_report(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, n: int = 20, trees: int = 10, seed: int = SEED, threshold: float = 0.5) -> DataFrame:
    """Check the last closed slot even if one service or both were silent then.

    Slots without activity count as 0 instead of vanishing, so an outage shows as a fall to 0.
    Flagged metrics go to the outbox partition (``outage_alerts``, as_of).
    """
    ws = Workspace(spark, data_dir)
    slots = product_ops.with_silent_slots(build_product_slots(ws, as_of, "outer"), *closed_slot_bounds(as_of))
    return check_latest_slot(ws, slots, "outage_alerts", "outage_checks", as_of, n, trees, seed, threshold)


def alert_messages(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, n: int = 20, trees: int = 10, seed: int = SEED, threshold: float = 0.5, how: str = "inner") -> DataFrame:
    """Alert texts for the metrics flagged in the latest slot."""
    series = anomaly.metric_series(build_product_slots(Workspace(spark, data_dir), as_of, how))
    return anomaly.alert_messages(anomaly.series_alerts(series, True, n, trees, threshold, seed))


def alert_context(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, n: int = 20, trees: int = 10, seed: int = SEED, points: int = 20, threshold: float = 0.5, how: str = "inner") -> DataFrame:
    """The recent points of each flagged metric, for a chart beside the alert."""
    series = anomaly.metric_series(build_product_slots(Workspace(spark, data_dir), as_of, how))
    return anomaly.alert_context(series, anomaly.series_alerts(series, True, n, trees, threshold, seed), points)


ALERT_BREAKDOWN_SQL = """
WITH e AS (
  SELECT 'users' AS metric, user_id, time, gender, age, os, true AS counts FROM feed_actions
  UNION ALL SELECT 'views', NULL, time, gender, age, os, action = 'view' FROM feed_actions
  UNION ALL SELECT 'likes', NULL, time, gender, age, os, action = 'like' FROM feed_actions
  UNION ALL SELECT 'messages_sent', NULL, time, gender, age, os, true FROM message_actions),
r AS (SELECT *, time >= TIMESTAMP '2026-03-08 10:45:00' AS now FROM e
      WHERE time >= TIMESTAMP '2026-03-08 10:30:00' AND time < TIMESTAMP '2026-03-08 11:00:00'),
d AS (SELECT *, 'all' AS dimension, 'all' AS segment FROM r
      UNION ALL SELECT *, 'gender', coalesce(CAST(gender AS VARCHAR), 'unknown') FROM r
      UNION ALL SELECT *, 'age', coalesce(CAST(NULLIF(age, 0) AS VARCHAR), 'unknown') FROM r
      UNION ALL SELECT *, 'os', coalesce(trim(lower(os), ' '), 'unknown') FROM r),
v AS (SELECT metric, dimension, segment,
             CASE WHEN metric = 'users' THEN count(DISTINCT user_id) FILTER (now) ELSE count_if(counts AND now) END AS value,
             CASE WHEN metric = 'users' THEN count(DISTINCT user_id) FILTER (NOT now) ELSE count_if(counts AND NOT now) END AS previous_value
      FROM d GROUP BY metric, dimension, segment),
w AS (SELECT metric, value - previous_value AS whole FROM v WHERE dimension = 'all')
SELECT metric, dimension, segment, CAST(value AS BIGINT) AS value, CAST(previous_value AS BIGINT) AS previous_value,
       CAST(value - previous_value AS BIGINT) AS change, 100 * (value - previous_value)::DOUBLE / NULLIF(whole, 0) AS share_pct
FROM v JOIN w USING (metric) WHERE dimension <> 'all'
"""


def alert_breakdown(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Which user segments account for each metric's change in the latest slot, to find an alert's cause."""
    ws = Workspace(spark, data_dir)
    return audience.slot_breakdown(ws.feed(), ws.messages(), as_of)
