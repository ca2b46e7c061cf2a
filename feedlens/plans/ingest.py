"""Ingest jobs: schema-checked scans with quarantine, and SQL over the registered logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.workspace import Workspace
from feedlens.sources.logs import LOG_DATE, ScanResult, scan_feed, scan_messages
from feedlens.sources.sinks import replace_partition
from feedlens.sources.sql import read_query, register_logs

FEED_SCAN_SQL = """
SELECT * FROM feed_actions
WHERE time >= TIMESTAMP '2000-01-01 00:00:00' AND user_id > 0 AND action IN ('view', 'like')
"""

MESSAGE_SCAN_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, gender, age, os, insert_time FROM message_actions
WHERE time >= TIMESTAMP '2000-01-01 00:00:00' AND reciever_id IS NOT NULL
"""


def record_scan(ws: Workspace, table: str, result: ScanResult) -> None:
    """Write the quarantined rows and the rows of each outcome, from one read of the log, replacing earlier runs."""
    quarantine, observed = result.counted_quarantine()
    replace_partition(quarantine, ws.out("quarantine"), source=table)
    counts = [(outcome, rows) for outcome, rows in observed.get.items() if rows]
    replace_partition(ws.spark.createDataFrame(counts, "outcome string, rows long").coalesce(1), ws.out("scan_counts"), source=table)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows; rows with a reset clock, unknown user or bad action are quarantined with a reason."""
    ws = Workspace(spark, data_dir)
    result = scan_feed(spark, ws.tables.feed)
    record_scan(ws, "feed_actions", result)
    return result.valid.drop(LOG_DATE) if LOG_DATE in result.valid.columns else result.valid


def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid message rows with ``receiver_id``; rows with a reset clock or no receiver are quarantined."""
    ws = Workspace(spark, data_dir)
    result = scan_messages(spark, ws.tables.messages)
    record_scan(ws, "message_actions", result)
    return result.valid.drop(LOG_DATE) if LOG_DATE in result.valid.columns else result.valid


DAILY_ACTIVITY_SQL = """
SELECT f.date, f.feed_users, f.feed_rows, coalesce(m.senders, 0) AS senders, coalesce(m.messages, 0) AS messages
FROM (SELECT to_date(time) AS date, count(DISTINCT user_id) AS feed_users, count(*) AS feed_rows
      FROM feed_actions GROUP BY to_date(time)) f
LEFT JOIN (SELECT to_date(time) AS date, count(DISTINCT user_id) AS senders, count(*) AS messages
           FROM message_actions GROUP BY to_date(time)) m
ON f.date = m.date
"""


def sql_source(spark: SparkSession, data_dir: str, sql: str = DAILY_ACTIVITY_SQL, jdbc: dict | None = None) -> DataFrame:
    """Run SQL over the logs registered as views (``feed_actions``, ``message_actions``, ``experiments``).

    The default text is a daily activity overview of both logs.
    """
    if jdbc is None:
        register_logs(spark, Workspace(spark, data_dir).tables)
    return read_query(spark, sql, jdbc)
