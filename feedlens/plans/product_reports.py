"""Daily feed-and-messenger report jobs: messenger degrees, user-days, KPIs, rankings, exports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import TimeLike
from feedlens.operators import feed as feed_ops
from feedlens.operators import messenger as msg_ops
from feedlens.operators import product as product_ops
from feedlens.operators import reports, restatement
from feedlens.operators.periods import trailing_days
from feedlens.plans.config import EVENT_SPAN, PRODUCT_REPORT_DAYS, REPORT_AS_OF
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import publish, read_csv, read_outbox, write_csv, write_partitions

_WINDOW = "CAST(time AS DATE) BETWEEN DATE '2026-02-28' AND DATE '2026-03-07'"

MESSAGES_SENT_DAILY_SQL = f"""
SELECT CAST(time AS DATE) AS date, user_id, gender, age, os,
       CAST(count(*) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT reciever_id) AS BIGINT) AS users_sent
FROM message_actions
WHERE {_WINDOW}
GROUP BY ALL
"""


def _messages(ws: Workspace, as_of: TimeLike, days: int) -> DataFrame:
    return trailing_days(ws.messages(), as_of, days)


def _feed(ws: Workspace, as_of: TimeLike, days: int) -> DataFrame:
    return trailing_days(ws.feed(), as_of, days)


def messages_sent_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Messages sent and distinct recipients per date and sender with the sender's attributes."""
    return msg_ops.messages_sent_daily(_messages(Workspace(spark, data_dir), as_of, days))


MESSAGES_RECEIVED_DAILY_SQL = f"""
SELECT CAST(time AS DATE) AS date, reciever_id AS receiver_id,
       CAST(count(*) AS BIGINT) AS messages_received,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions
WHERE {_WINDOW} AND reciever_id IS NOT NULL
GROUP BY ALL
"""


def messages_received_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Messages received and distinct senders per date and receiver."""
    return msg_ops.messages_received_daily(_messages(Workspace(spark, data_dir), as_of, days))


MESSENGER_USER_DAILY_SQL = f"""
WITH s AS (
  SELECT CAST(time AS DATE) AS date, user_id, count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM message_actions WHERE {_WINDOW} GROUP BY 1, 2
), r AS (
  SELECT CAST(time AS DATE) AS date, reciever_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE {_WINDOW} AND reciever_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.date, r.date) AS date, coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM s FULL JOIN r ON s.date = r.date AND s.user_id = r.user_id
"""


def messenger_user_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Per date and user: messages sent and received with distinct recipients and senders."""
    return msg_ops.messenger_user_daily(_messages(Workspace(spark, data_dir), as_of, days))


MESSENGER_USER_DAILY_BY_USER_SQL = f"""
WITH s AS (
  SELECT CAST(time AS DATE) AS date, user_id, gender, age, os,
         count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM message_actions WHERE {_WINDOW} GROUP BY ALL
), r AS (
  SELECT CAST(time AS DATE) AS r_date, reciever_id AS user_id, gender, age, os,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE {_WINDOW} AND reciever_id IS NOT NULL GROUP BY ALL
)
SELECT s.date, s.user_id, s.gender, s.age, s.os,
       CAST(s.messages_sent AS BIGINT) AS messages_sent, CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
FROM s LEFT JOIN r ON s.user_id = r.user_id
"""


def messenger_user_daily_by_user(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """The original join of sent and received groups on user alone (sums inflate across days)."""
    return msg_ops.messenger_user_daily_by_user(_messages(Workspace(spark, data_dir), as_of, days))


def contacts_approx(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Messenger user-days with approximate counts of recipients and senders; message counts exact.

    A sketch keeps a few contacts as they are, so most users' counts are exact and their
    sketches small; for large sets three standard deviations stay near 6%.
    """
    out = msg_ops.messenger_user_daily(_messages(Workspace(spark, data_dir), as_of, days), approx=True)
    return out.select("date", "user_id", "messages_sent", "users_sent", "messages_received", "users_received")


def build_user_daily(feed: DataFrame, messages: DataFrame, as_of: TimeLike, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """User-days active on the feed and the messenger over the report window."""
    feed_days = feed_ops.feed_user_daily(feed, as_of, days)
    rows = trailing_days(messages, as_of, days)
    return product_ops.product_user_daily(feed_days, msg_ops.messages_sent_daily(rows), msg_ops.messages_received_daily(rows))


PRODUCT_USER_DAILY_SQL = f"""
WITH f AS (
  SELECT CAST(time AS DATE) AS date, user_id, gender, age, os,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions WHERE {_WINDOW} GROUP BY ALL
), s AS (
  SELECT CAST(time AS DATE) AS date, user_id, gender, age, os,
         count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM message_actions WHERE {_WINDOW} GROUP BY ALL
), r AS (
  SELECT CAST(time AS DATE) AS date, reciever_id AS user_id,
         count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE {_WINDOW} AND reciever_id IS NOT NULL GROUP BY ALL
)
SELECT f.date, f.user_id, f.gender, f.age, f.os,
       CAST(f.views AS BIGINT) AS views, CAST(f.likes AS BIGINT) AS likes,
       CAST(s.messages_sent AS BIGINT) AS messages_sent, CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received,
       f.likes::DOUBLE / NULLIF(f.views, 0) AS ctr
FROM f
JOIN s ON f.date = s.date AND f.user_id = s.user_id AND f.gender = s.gender AND f.age = s.age AND f.os = s.os
LEFT JOIN r ON f.date = r.date AND f.user_id = r.user_id
"""


PRODUCT_USER_DAILY_ANY_SQL = f"""
WITH f AS (
  SELECT CAST(time AS DATE) AS date, user_id, count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM feed_actions WHERE {_WINDOW} GROUP BY 1, 2
), m AS ({MESSENGER_USER_DAILY_SQL.strip()})
SELECT coalesce(f.date, m.date) AS date, coalesce(f.user_id, m.user_id) AS user_id,
       CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received,
       coalesce(likes, 0)::DOUBLE / NULLIF(coalesce(views, 0), 0) AS ctr
FROM f FULL JOIN m ON f.date = m.date AND f.user_id = m.user_id
"""

PRODUCT_DAY_KPIS_SQL = f"""
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS dau, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes, sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent
FROM ({PRODUCT_USER_DAILY_SQL.strip()}) u
WHERE date = DATE '2026-03-07'
"""

PRODUCT_DAILY_KPIS_SQL = f"""
SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent,
       sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr,
       sum(views)::DOUBLE / count(DISTINCT user_id) AS views_per_user,
       sum(likes)::DOUBLE / count(DISTINCT user_id) AS likes_per_user,
       sum(messages_sent)::DOUBLE / count(DISTINCT user_id) AS messages_per_user
FROM ({PRODUCT_USER_DAILY_SQL.strip()}) u
GROUP BY date
"""

TOP_USERS_SQL = f"""
WITH p AS (
  SELECT user_id, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
         CAST(sum(messages_sent) AS BIGINT) AS messages_sent, CAST(sum(users_received) AS BIGINT) AS users_received,
         CAST(sum(users_sent) AS BIGINT) AS users_sent, avg(ctr) AS ctr
  FROM ({PRODUCT_USER_DAILY_SQL.strip()}) u GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY round(ctr, 12) DESC NULLS LAST, user_id) - 1 AS INTEGER) AS rank, *
FROM p ORDER BY rank LIMIT 30
"""

PRODUCT_TREND_SQL = f"""
WITH d AS ({PRODUCT_DAILY_KPIS_SQL.strip()})
SELECT 'dau' AS panel, 'dau' AS series, date, dau::DOUBLE AS value FROM d
UNION ALL SELECT 'ctr', 'ctr', date, ctr FROM d
UNION ALL SELECT 'totals', 'views', date, views::DOUBLE FROM d
UNION ALL SELECT 'totals', 'likes', date, likes::DOUBLE FROM d
UNION ALL SELECT 'totals', 'messages_sent', date, messages_sent::DOUBLE FROM d
UNION ALL SELECT 'per_user', 'views_per_user', date, views_per_user FROM d
UNION ALL SELECT 'per_user', 'likes_per_user', date, likes_per_user FROM d
UNION ALL SELECT 'per_user', 'messages_per_user', date, messages_per_user FROM d
"""


def product_user_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """User-days active on both services: feed counts joined to messages sent and received."""
    ws = Workspace(spark, data_dir)
    return build_user_daily(ws.feed(), ws.messages(), as_of, days)


def product_user_daily_any(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """User-days active on either service with zero-filled counts from both."""
    ws = Workspace(spark, data_dir)
    return product_ops.product_user_daily_any(_feed(ws, as_of, days), _messages(ws, as_of, days))


def product_day_kpis(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Yesterday's DAU, views, likes, pooled CTR and messages sent over user-days of both services."""
    ws = Workspace(spark, data_dir)
    return product_ops.product_day_kpis(build_user_daily(ws.feed(), ws.messages(), as_of, days), as_of)


def product_daily_kpis(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Product KPIs per day of the report window."""
    ws = Workspace(spark, data_dir)
    return product_ops.product_daily_kpis(build_user_daily(ws.feed(), ws.messages(), as_of, days))


def top_users(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS, k: int = 30) -> DataFrame:
    """The users with the highest mean daily CTR, with their summed counts and rank."""
    ws = Workspace(spark, data_dir)
    return product_ops.top_users(build_user_daily(ws.feed(), ws.messages(), as_of, days), k)


def product_trend(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Chart rows of the product report: DAU, CTR, totals and per-user rates per day."""
    ws = Workspace(spark, data_dir)
    daily = product_ops.product_daily_kpis(build_user_daily(ws.feed(), ws.messages(), as_of, days))
    return reports.trend_series(daily, reports.PRODUCT_PANELS)


def product_report_text(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Yesterday's product KPIs with the message text of the daily report."""
    ws = Workspace(spark, data_dir)
    kpis = product_ops.product_day_kpis(build_user_daily(ws.feed(), ws.messages(), as_of, days), as_of)
    return reports.product_report_text(kpis)


TOP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)


def csv_roundtrip(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS, k: int = 30) -> DataFrame:
    """Export the top-users ranking as CSV with a header and read it back with its types."""
    ws = Workspace(spark, data_dir)
    path = ws.out("exports", "top_active_users.csv")
    write_csv(top_users(spark, data_dir, as_of, days, k), path)
    return read_csv(spark, path, TOP_USERS_SCHEMA)


class ProductReport:
    """The product report's tables over one shared, persisted user-day table."""

    def __init__(self, feed: DataFrame, messages: DataFrame, as_of: TimeLike, days: int = PRODUCT_REPORT_DAYS, k: int = 30):
        self.as_of = as_of
        self.user_daily = build_user_daily(feed, messages, as_of, days).persist(StorageLevel.MEMORY_AND_DISK)
        self.daily = product_ops.product_daily_kpis(self.user_daily)
        self.text = reports.product_report_text(product_ops.product_day_kpis(self.user_daily, as_of))
        self.trend = reports.trend_series(self.daily, reports.PRODUCT_PANELS)
        self.posts = feed_ops.post_metrics(feed, as_of).persist(StorageLevel.MEMORY_AND_DISK)
        self.top_users = product_ops.top_users(self.user_daily, k)
        self.top_posts = product_ops.top_posts(self.posts, k)

    def parts(self) -> DataFrame:
        """Outbox parts in delivery order: summary, trend, top users CSV, top posts CSV."""
        a = self.as_of
        return (
            reports.text_part(self.text, "product", a, 0)
            .unionByName(reports.table_part(self.trend, "product", a, 1, "table", "trend", ["panel", "series", "date"]))
            .unionByName(reports.table_part(self.top_users, "product", a, 2, "csv", "top_active_users.csv", ["rank"]))
            .unionByName(reports.table_part(self.top_posts, "product", a, 3, "csv", "top_posts.csv", ["rank"]))
        )

    def release(self) -> None:
        self.user_daily.unpersist()
        self.posts.unpersist()


def _publish_product(ws: Workspace, as_of: TimeLike, days: int, k: int) -> ProductReport:
    report = ProductReport(ws.feed(), ws.messages(), as_of, days, k)
    publish(report.parts(), ws.out("outbox"))
    write_csv(report.top_users, ws.out("exports", "top_active_users.csv"))
    write_csv(report.top_posts, ws.out("exports", "top_posts.csv"))
    return report


def report_outbox(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS, k: int = 30) -> DataFrame:
    """Publish the product report twice and return its outbox partition (one run's rows)."""
    ws = Workspace(spark, data_dir)
    for _ in range(2):
        _publish_product(ws, as_of, days, k).release()
    return read_outbox(spark, ws.out("outbox"), "product", as_of)


def product_daily_report(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS, k: int = 30) -> DataFrame:
    """Publish the daily product report and its KPI table; return the KPI rows per day.

    The KPI table is partitioned by report run and replaced on rerun.
    """
    ws = Workspace(spark, data_dir)
    report = _publish_product(ws, as_of, days, k)
    try:
        kpis = report.daily.withColumn("run", F.lit(_run_key(as_of)))
        write_partitions(kpis, ws.out("product_daily_kpis"), ["run"])
    finally:
        report.release()
    stored = spark.read.option("basePath", ws.out("product_daily_kpis")).parquet(ws.out("product_daily_kpis", f"run={_run_key(as_of)}"))
    return stored.select(*PRODUCT_KPI_COLUMNS)


PRODUCT_KPI_COLUMNS = [
    "date", "dau", "views", "likes", "messages_sent", "users_received", "users_sent",
    "ctr", "views_per_user", "likes_per_user", "messages_per_user",
]


def _run_key(as_of: TimeLike) -> str:
    from feedlens.functions.columns import to_datetime

    return to_datetime(as_of).strftime("%Y-%m-%dT%H-%M-%S")


REPORT_RESTATEMENT_SQL = """
WITH e AS (SELECT CAST(time AS DATE) AS date, insert_time, user_id, action = 'view' AS view, action = 'like' AS liked, false AS message FROM feed_actions
           UNION ALL SELECT CAST(time AS DATE), insert_time, NULL, false, false, true FROM message_actions),
r AS (SELECT *, insert_time <= date + INTERVAL 35 HOUR AS seen FROM e WHERE date BETWEEN DATE '2026-02-02' AND DATE '2026-03-08')
SELECT date, CAST(count(DISTINCT user_id) FILTER (seen) AS BIGINT) AS dau_reported, CAST(count(DISTINCT user_id) AS BIGINT) AS dau_final,
       CAST(count_if(view AND seen) AS BIGINT) AS views_reported, CAST(count_if(view) AS BIGINT) AS views_final,
       CAST(count_if(liked AND seen) AS BIGINT) AS likes_reported, CAST(count_if(liked) AS BIGINT) AS likes_final,
       count_if(liked AND seen)::DOUBLE / NULLIF(count_if(view AND seen), 0) AS ctr_reported,
       count_if(liked)::DOUBLE / NULLIF(count_if(view), 0) AS ctr_final,
       CAST(count_if(message AND seen) AS BIGINT) AS messages_reported, CAST(count_if(message) AS BIGINT) AS messages_final,
       CAST(greatest(1, ceil((epoch_us(max(insert_time)) - epoch_us(date + INTERVAL 11 HOUR)) / 86400e6)) AS INT) AS settled_after
FROM r GROUP BY date
"""


def report_restatement(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1], report_hour: int = 11) -> DataFrame:
    """Each day's figures as the next morning's report saw them, beside those after all late rows arrived."""
    ws = Workspace(spark, data_dir)
    return restatement.report_restatement(ws.feed(), ws.messages(), start, end, report_hour)
