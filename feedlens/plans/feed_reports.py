"""Daily feed report jobs: yesterday's KPIs, the 7-day trend, posts, slots and their upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import TimeLike, day_literal, ntz, ratio, to_day
from feedlens.operators import feed as feed_ops
from feedlens.operators import product as product_ops
from feedlens.operators import reports
from feedlens.operators.periods import between_dates, trailing_days, trailing_window
from feedlens.operators.ranks import materialize
from feedlens.plans.config import BACKFILL_DAYS, FEED_REPORT_DAYS, PRODUCT_REPORT_DAYS, REPORT_AS_OF, STORE_RUN_DAYS
from feedlens.plans.workspace import Workspace
from feedlens.sources.sinks import publish, read_outbox, read_partitions, replace_partition, write_partitions

FEED_DAY_KPIS_SQL = """
SELECT max(CAST(time AS DATE)) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2026-03-07'
"""


def feed_day_kpis(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Yesterday's feed KPIs in one row: date, DAU, views, likes and CTR."""
    return feed_ops.feed_day_kpis(Workspace(spark, data_dir).feed(), as_of)


FEED_DAILY_KPIS_SQL = """
SELECT CAST(time AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
GROUP BY 1
"""


def feed_daily_kpis(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """Feed DAU, views, likes and CTR per day over the complete days before the report."""
    return feed_ops.feed_daily_kpis(Workspace(spark, data_dir).feed(), as_of, days)


POST_METRICS_SQL = """
SELECT post_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS coverage,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(time AS DATE) = DATE '2026-03-07' AND post_id IS NOT NULL
GROUP BY post_id
"""


def post_metrics(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Per post for yesterday: coverage (distinct users), views and likes."""
    return feed_ops.post_metrics(Workspace(spark, data_dir).feed(), as_of)


FEED_USER_DAILY_SQL = """
SELECT CAST(time AS DATE) AS date, user_id, gender, age, os,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-28' AND DATE '2026-03-07'
GROUP BY ALL
"""


def feed_user_daily(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = PRODUCT_REPORT_DAYS) -> DataFrame:
    """Feed views and likes per (date, user, gender, age, os) over the days before the report."""
    return feed_ops.feed_user_daily(Workspace(spark, data_dir).feed(), as_of, days)


TOP_POSTS_SQL = """
WITH posts AS (
  SELECT post_id,
         CAST(count(DISTINCT user_id) AS BIGINT) AS coverage,
         CAST(count_if(action = 'view') AS BIGINT) AS views,
         CAST(count_if(action = 'like') AS BIGINT) AS likes
  FROM feed_actions
  WHERE CAST(time AS DATE) = DATE '2026-03-07' AND post_id IS NOT NULL
  GROUP BY post_id
)
SELECT CAST(row_number() OVER (ORDER BY likes DESC, post_id) - 1 AS INTEGER) AS rank,
       post_id, coverage, views, likes, likes::DOUBLE / NULLIF(views, 0) AS ctr
FROM posts
ORDER BY likes DESC, post_id
LIMIT 30
"""


def top_posts(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, k: int = 30) -> DataFrame:
    """Yesterday's most liked posts with coverage, views, likes, CTR and rank."""
    return product_ops.top_posts(feed_ops.post_metrics(Workspace(spark, data_dir).feed(), as_of), k)


FEED_TREND_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS date,
         count(DISTINCT user_id)::DOUBLE AS dau,
         count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr,
         count_if(action = 'view')::DOUBLE AS views,
         count_if(action = 'like')::DOUBLE AS likes
  FROM feed_actions
  WHERE CAST(time AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
  GROUP BY 1
)
SELECT 'dau' AS panel, 'dau' AS series, date, dau AS value FROM d
UNION ALL SELECT 'ctr', 'ctr', date, ctr FROM d
UNION ALL SELECT 'views', 'views', date, views FROM d
UNION ALL SELECT 'likes', 'likes', date, likes FROM d
"""


def feed_trend(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """Chart rows (panel, series, date, value) of the feed report's daily DAU, CTR, views and likes."""
    daily = feed_ops.feed_daily_kpis(Workspace(spark, data_dir).feed(), as_of, days)
    return reports.trend_series(daily, reports.FEED_PANELS)


def feed_report_text(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Yesterday's feed KPIs with the message text of the daily report."""
    return reports.feed_report_text(feed_ops.feed_day_kpis(Workspace(spark, data_dir).feed(), as_of))


FEED_SLOTS_SQL = """
SELECT time_bucket(INTERVAL '15 minutes', time) AS slot,
       CAST(time_bucket(INTERVAL '15 minutes', time) AS DATE) AS date,
       strftime(time_bucket(INTERVAL '15 minutes', time), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2026-03-07 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
GROUP BY 1, 2, 3
"""


def feed_slots(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, minutes: int = 15) -> DataFrame:
    """Feed users, views, likes and CTR per closed 15-minute slot since yesterday 00:00."""
    return feed_ops.feed_slots(Workspace(spark, data_dir).feed(), as_of, minutes)


def feed_report_parts(feed: DataFrame, as_of: TimeLike, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """The feed report as outbox parts: seq 0 the summary text, seq 1 the trend as CSV."""
    text = reports.feed_report_text(feed_ops.feed_day_kpis(feed, as_of))
    trend = reports.trend_series(feed_ops.feed_daily_kpis(feed, as_of, days), reports.FEED_PANELS)
    return reports.text_part(text, "feed", as_of, 0).unionByName(
        reports.table_part(trend, "feed", as_of, 1, "table", "trend", ["panel", "series", "date"])
    )


def feed_daily_report(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF, days: int = FEED_REPORT_DAYS) -> DataFrame:
    """Publish the daily feed report to the outbox and return its partition.

    The (report, as_of) partition is overwritten, so a rerun leaves the same rows.
    """
    ws = Workspace(spark, data_dir)
    outbox = ws.out("outbox")
    publish(feed_report_parts(ws.feed(), as_of, days), outbox)
    return read_outbox(spark, outbox, "feed", as_of)


def _days(first: TimeLike, last: TimeLike) -> list[dt.date]:
    a, b = to_day(first), to_day(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def report_calendar(spark: SparkSession, first: TimeLike, last: TimeLike, days: int, at: dt.time = dt.time(11)) -> DataFrame:
    """(as_of, date) for every report day in [first, last] and each of its ``days`` trailing days.

    The table is built from the parameters alone: its size is the number of
    report days times ``days``, independent of the data.
    """
    rows = []
    for day in _days(first, last):
        as_of = dt.datetime.combine(day, at)
        rows += [(as_of, day - dt.timedelta(days=k)) for k in range(1, days + 1)]
    schema = T.StructType([T.StructField("as_of", T.TimestampNTZType()), T.StructField("date", T.DateType())])
    return spark.createDataFrame(rows, schema)


FEED_REPORT_BACKFILL_SQL = """
WITH d AS (
  SELECT CAST(time AS DATE) AS date,
         CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(count_if(action = 'view') AS BIGINT) AS views,
         CAST(count_if(action = 'like') AS BIGINT) AS likes,
         count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
  FROM feed_actions GROUP BY 1
), r AS (
  SELECT CAST(day AS DATE) AS report_day FROM range(DATE '2026-02-09', DATE '2026-03-10', INTERVAL 1 DAY) t(day)
)
SELECT CAST(r.report_day AS TIMESTAMP) + INTERVAL 11 HOUR AS as_of, d.date, d.dau, d.views, d.likes, d.ctr
FROM r JOIN d ON d.date >= r.report_day - 7 AND d.date <= r.report_day - 1
"""


def feed_report_backfill(
    spark: SparkSession,
    data_dir: str,
    first: TimeLike = BACKFILL_DAYS[0],
    last: TimeLike = BACKFILL_DAYS[1],
    days: int = FEED_REPORT_DAYS,
) -> DataFrame:
    """Rebuild the 7-day KPI table of every daily feed report from ``first`` to ``last``.

    Daily KPIs are aggregated once over the whole range and spread to each
    report's window through a parameter-sized calendar, so the cost is one
    scan however many reports are rebuilt.  Each report's outbox partition
    (summary text and trend) is replaced; partitions outside the range are not
    touched.
    """
    ws = Workspace(spark, data_dir)
    feed = ws.feed()
    first_day, last_day = to_day(first), to_day(last)
    rows = between_dates(feed, first_day - dt.timedelta(days=days), last_day - dt.timedelta(days=1))
    daily = materialize(feed_ops.daily_kpis(rows))
    calendar = report_calendar(spark, first_day, last_day, days)
    table = F.broadcast(calendar).join(daily, "date", "inner").select("as_of", "date", "dau", "views", "likes", "ctr")

    yesterday = report_calendar(spark, first_day, last_day, 1)
    kpis = yesterday.join(daily, "date", "left").select(
        "as_of",
        F.when(F.col("dau").isNotNull(), F.col("date")).alias("date"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["dau", "views", "likes"]],
    ).withColumn("ctr", ratio("likes", "views"))
    text = reports.feed_report_text(kpis)
    trend = reports.trend_series(table, reports.FEED_PANELS, ids=("as_of", "date"))
    tables = reports.table_part(trend, "feed", None, 1, "table", "trend", ["panel", "series", "date"])
    # A report over days without events has an empty trend, not none.
    empty = reports.table_part(trend.limit(0).drop("as_of"), "feed", first_day, 1, "table", "trend", ["panel", "series", "date"]).drop("as_of")
    missing = yesterday.select("as_of").join(tables, "as_of", "left_anti").crossJoin(F.broadcast(empty))
    publish(reports.text_part(text, "feed", None, 0).unionByName(tables).unionByName(missing), ws.out("outbox"))
    return table


STORE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
    ]
)


#: Files that a date of the store is spread over at most, unless they grow too long.
STORE_FILES = 200


def replace_days(fresh: DataFrame, arrived: DataFrame, store_path: str, first: dt.date, last: dt.date) -> None:
    """Replace the store's dates from ``first`` to ``last`` with ``fresh``, worked out from the events ``arrived``.

    Dates that have rows are replaced in one commit.  Stored dates that have none any more are emptied after it.
    """
    spread = fresh.select(*STORE_SCHEMA.fieldNames()).repartition("date", F.pmod(F.xxhash64("user_id"), F.lit(STORE_FILES)))
    write_partitions(spread, store_path, ["date"], compact=False)
    stored = fresh.sparkSession.read.schema(STORE_SCHEMA).parquet(store_path).where(F.col("date").between(day_literal(first), day_literal(last)))
    # At most one row for each covered date.
    stale = stored.select("date").distinct().join(arrived.select(F.to_date("time").alias("date")).distinct(), "date", "left_anti").collect()
    for row in stale:
        replace_partition(fresh.limit(0), store_path, date=row.date.isoformat())


def update_user_day_store(feed: DataFrame, store_path: str, as_of: TimeLike, days: int = PRODUCT_REPORT_DAYS) -> None:
    """One daily run: recompute the ``days`` dates before ``as_of`` from rows arrived by ``as_of``.

    Only those date partitions of the store are replaced, in one commit, so a
    run that fails midway leaves the store as it was and can simply be rerun.
    """
    arrived = feed.where(F.col("insert_time") <= ntz(as_of))
    fresh = feed_ops.feed_user_daily(arrived, as_of, days)
    replace_days(fresh, trailing_days(arrived, as_of, days), store_path, *trailing_window(as_of, days))


def replay_user_day_store(feed: DataFrame, store_path: str, first: TimeLike, last: TimeLike, days: int = PRODUCT_REPORT_DAYS, at: dt.time = dt.time(11)) -> None:
    """Apply the daily runs for report days ``first``..``last`` in order, as one job.

    Each run replaces its dates, so after the runs a date d holds what the
    last run covering it computed: rows with insert_time up to
    min(d + days, last) at ``at``.  Writing that directly gives the same store
    as running the days one by one, with a single scan.
    """
    first_day, last_day = to_day(first), to_day(last)
    dates = _days(first_day - dt.timedelta(days=days), last_day - dt.timedelta(days=1))
    cutoffs = [(d, dt.datetime.combine(min(d + dt.timedelta(days=days), last_day), at)) for d in dates if d + dt.timedelta(days=days) >= first_day]
    spark = feed.sparkSession
    schema = T.StructType([T.StructField("date", T.DateType()), T.StructField("cutoff", T.TimestampNTZType())])
    cutoff = spark.createDataFrame(cutoffs, schema)
    rows = between_dates(feed, cutoffs[0][0], cutoffs[-1][0]).withColumn("date", F.to_date("time"))
    arrived = rows.join(F.broadcast(cutoff), "date").where(F.col("insert_time") <= F.col("cutoff"))
    replace_days(feed_ops.user_day_counts(arrived.drop("date")), arrived, store_path, cutoffs[0][0], cutoffs[-1][0])


USER_DAY_STORE_MERGE_SQL = """
WITH c AS (
  SELECT CAST(day AS DATE) AS date,
         CAST(least(CAST(day AS DATE) + 8, DATE '2026-03-09') AS TIMESTAMP) + INTERVAL 11 HOUR AS cutoff
  FROM range(DATE '2026-01-26', DATE '2026-03-09', INTERVAL 1 DAY) t(day)
)
SELECT c.date, f.user_id, f.gender, f.age, f.os,
       CAST(count_if(f.action = 'view') AS BIGINT) AS views, CAST(count_if(f.action = 'like') AS BIGINT) AS likes
FROM feed_actions f JOIN c ON CAST(f.time AS DATE) = c.date AND f.insert_time <= c.cutoff
GROUP BY ALL
"""


def user_day_store_merge(
    spark: SparkSession,
    data_dir: str,
    first: TimeLike = STORE_RUN_DAYS[0],
    last: TimeLike = STORE_RUN_DAYS[1],
    days: int = PRODUCT_REPORT_DAYS,
) -> DataFrame:
    """The stored feed user-day table after the daily runs from ``first`` to ``last``."""
    ws = Workspace(spark, data_dir)
    store = ws.out("feed_user_day_store")
    replay_user_day_store(ws.feed(), store, first, last, days)
    lo, hi = to_day(first) - dt.timedelta(days=days), to_day(last) - dt.timedelta(days=1)
    return read_partitions(spark, store, STORE_SCHEMA).where(F.col("date").between(day_literal(lo), day_literal(hi)))
