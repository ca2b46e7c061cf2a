"""Dashboard dataset jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.columns import TimeLike
from feedlens.operators import audience, messenger
from feedlens.operators import dashboards as dash
from feedlens.operators import user_history as history
from feedlens.plans.config import EVENT_SPAN, FORECAST_AS_OF, REPORT_AS_OF
from feedlens.plans.workspace import Workspace

DASHBOARD_FEED_SQL = """
SELECT CAST(time AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-03-08'
GROUP BY 1
"""


def dashboard_feed(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1]) -> DataFrame:
    """Feed overview per day: users, posts, views, likes and CTR."""
    return dash.feed_overview(Workspace(spark, data_dir).feed(), start, end)


DASHBOARD_FEED_WEEKLY_SQL = """
SELECT CAST(date_trunc('week', time) AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-03-08'
GROUP BY 1
"""


def dashboard_feed_weekly(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1]) -> DataFrame:
    """Feed overview per week (weeks start on Monday; ``date`` is the Monday): distinct counts over the week."""
    return dash.feed_overview(Workspace(spark, data_dir).feed(), start, end, grain="week")


DASHBOARD_OVERLAP_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM feed_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-03-08'),
     m AS (SELECT DISTINCT CAST(time AS DATE) AS date, user_id FROM message_actions
           WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-03-08')
SELECT coalesce(f.date, m.date) AS date,
       CAST(count_if(m.user_id IS NULL) AS BIGINT) AS feed_only,
       CAST(count_if(f.user_id IS NULL) AS BIGINT) AS messenger_only,
       CAST(count_if(f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS BIGINT) AS both
FROM f FULL JOIN m ON f.date = m.date AND f.user_id = m.user_id
GROUP BY 1
"""


def dashboard_overlap(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1]) -> DataFrame:
    """Per day: users on the feed only, the messenger only (as senders) or both."""
    ws = Workspace(spark, data_dir)
    return dash.service_overlap(ws.feed(), ws.messages(), start, end)


DASHBOARD_TODAY_SQL = """
SELECT time_bucket(INTERVAL '15 minutes', time) AS slot,
       strftime(time_bucket(INTERVAL '15 minutes', time), '%H:%M') AS hm,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count_if(action = 'view') AS BIGINT) AS views,
       CAST(count_if(action = 'like') AS BIGINT) AS likes,
       count_if(action = 'like')::DOUBLE / NULLIF(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time >= TIMESTAMP '2026-03-08 00:00:00' AND time < TIMESTAMP '2026-03-08 11:00:00'
GROUP BY 1, 2
"""


def dashboard_today(spark: SparkSession, data_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Today's closed 15-minute slots: users, views, likes and CTR."""
    return dash.feed_today(Workspace(spark, data_dir).feed(), as_of)


DASHBOARD_MESSENGER_SQL = """
SELECT CAST(time AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
       CAST(count(DISTINCT reciever_id) AS BIGINT) AS receivers,
       CAST(count(*) AS BIGINT) AS messages,
       count(*)::DOUBLE / count(DISTINCT user_id) AS messages_per_sender
FROM message_actions
WHERE CAST(time AS DATE) BETWEEN DATE '2026-02-02' AND DATE '2026-03-08'
GROUP BY 1
"""


def dashboard_messenger(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1]) -> DataFrame:
    """Messenger overview per day: senders, receivers, messages and messages per sender."""
    return dash.messenger_overview(Workspace(spark, data_dir).messages(), start, end)


RETENTION_COHORTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS date FROM
             (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
           WHERE user_id <> 0 AND time >= TIMESTAMP '2026-02-02' AND time < TIMESTAMP '2026-03-09'),
c AS (SELECT user_id, min(date) AS cohort_date FROM e GROUP BY user_id),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY cohort_date),
g AS (SELECT cohort_date, cohort_size, unnest(range(0, DATE '2026-03-08' - cohort_date + 1)) AS day FROM s),
a AS (SELECT cohort_date, date - cohort_date AS day, count(*) AS active FROM e JOIN c USING (user_id) GROUP BY ALL)
SELECT g.cohort_date, CAST(g.day AS INT) AS day, CAST(cohort_size AS BIGINT) AS cohort_size, CAST(coalesce(active, 0) AS BIGINT) AS active_users,
       coalesce(active, 0)::DOUBLE / cohort_size AS retention
FROM g LEFT JOIN a ON g.cohort_date = a.cohort_date AND g.day = a.day
"""


def retention_cohorts(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1]) -> DataFrame:
    """Of the users first seen on each day, the share that came back on every later day."""
    ws = Workspace(spark, data_dir)
    return audience.retention_cohorts(ws.feed(), ws.messages(), start, end)


SERVICE_SESSIONS_SQL = """
WITH e AS (SELECT * FROM (SELECT user_id, time, true AS feed FROM feed_actions UNION ALL SELECT user_id, time, false FROM message_actions)
           WHERE user_id <> 0 AND time >= TIMESTAMP '2026-02-02' AND time < TIMESTAMP '2026-03-09'),
b AS (SELECT *, coalesce(time - lag(time) OVER (PARTITION BY user_id ORDER BY time) > INTERVAL 30 MINUTE, true) AS starts FROM e),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY time) AS session FROM b),
s AS (SELECT user_id, session, min(time) AS first, max(time) AS last, bool_or(feed) AS f, bool_or(NOT feed) AS m FROM n GROUP BY ALL)
SELECT CAST(first AS DATE) AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(NOT m) AS BIGINT) AS feed_only, CAST(count_if(NOT f) AS BIGINT) AS messenger_only, CAST(count_if(f AND m) AS BIGINT) AS both,
       avg(epoch_us(last) - epoch_us(first)) / 1e6 AS mean_seconds
FROM s GROUP BY 1
"""


def service_sessions(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1], gap_minutes: int = 30) -> DataFrame:
    """Sessions per day that used the feed, the messenger or both, to see how people move between them."""
    ws = Workspace(spark, data_dir)
    return audience.service_sessions(ws.feed(), ws.messages(), start, end, gap_minutes)


MESSAGE_REPLIES_SQL = """
WITH m AS (SELECT DISTINCT user_id AS a, reciever_id AS b, time FROM message_actions
           WHERE reciever_id <> user_id AND user_id <> 0 AND reciever_id <> 0 AND time >= TIMESTAMP '2026-02-02'),
r AS (SELECT m.a, m.b, m.time, min(n.time) AS answer FROM m
      LEFT JOIN m n ON n.a = m.b AND n.b = m.a AND n.time > m.time AND n.time <= m.time + INTERVAL 24 HOUR
      WHERE m.time < TIMESTAMP '2026-03-09' GROUP BY ALL)
SELECT CAST(time AS DATE) AS date, CAST(count(*) AS BIGINT) AS messages, CAST(count(answer) AS BIGINT) AS answered,
       100 * count(answer)::DOUBLE / count(*) AS answered_pct,
       quantile_cont((epoch_us(answer) - epoch_us(time)) / 6e7, 0.5) AS median_minutes
FROM r GROUP BY 1
"""


def message_replies(spark: SparkSession, data_dir: str, start: TimeLike = EVENT_SPAN[0], end: TimeLike = EVENT_SPAN[1], hours: int = 24) -> DataFrame:
    """How many messages get an answer within a day, and how long people wait for it."""
    return messenger.message_replies(Workspace(spark, data_dir).messages(), start, end, hours)


USER_HISTORY_SQL = """
WITH e AS (SELECT user_id, time, gender, age, os, exp_group FROM feed_actions
           UNION ALL SELECT user_id, time, gender, age, os, NULL FROM message_actions),
o AS (SELECT user_id, time, max(gender) AS gender, max(NULLIF(age, 0)) AS age, max(NULLIF(trim(lower(os), ' '), '')) AS os, max(exp_group) AS exp_group
      FROM e WHERE user_id <> 0 AND time >= TIMESTAMP '2026-02-02' GROUP BY user_id, time),
f AS (SELECT user_id, time,
             coalesce(last_value(gender IGNORE NULLS) OVER w, first_value(gender IGNORE NULLS) OVER a) AS gender,
             coalesce(last_value(age IGNORE NULLS) OVER w, first_value(age IGNORE NULLS) OVER a) AS age,
             coalesce(last_value(os IGNORE NULLS) OVER w, first_value(os IGNORE NULLS) OVER a) AS os,
             coalesce(last_value(exp_group IGNORE NULLS) OVER w, first_value(exp_group IGNORE NULLS) OVER a) AS exp_group
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    a AS (PARTITION BY user_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
n AS (SELECT *, concat_ws('|', coalesce(gender, -1), coalesce(age, -1), coalesce(os, ''), coalesce(exp_group, -1)) AS held FROM f),
r AS (SELECT *, lag(held) OVER (PARTITION BY user_id ORDER BY time) AS old FROM n)
SELECT user_id, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, gender, age, os, exp_group
FROM r WHERE old IS NULL OR old <> held
"""


def user_history(spark: SparkSession, data_dir: str, since: TimeLike = EVENT_SPAN[0]) -> DataFrame:
    """Each user's gender, age, platform and arm over time, so that reports can look up what held at a moment."""
    ws = Workspace(spark, data_dir)
    return history.attribute_history(ws.feed(), ws.messages(), since)


def return_forecast(spark: SparkSession, data_dir: str, as_of: TimeLike = FORECAST_AS_OF, first: TimeLike = EVENT_SPAN[0]) -> DataFrame:
    """How likely each user of the last weeks is to come back next week, to find those about to leave."""
    ws = Workspace(spark, data_dir)
    return history.return_forecast(ws.feed(), ws.messages(), first, as_of)
