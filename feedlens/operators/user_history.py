"""Each user's attributes over time, and how likely users are to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, event_date, ntz, tidy, to_day
from feedlens.operators.ranks import materialize

ATTRIBUTES = ["gender", "age", "os", "exp_group"]


def observations(feed: DataFrame, messages: DataFrame, since: TimeLike) -> DataFrame:
    """The known attributes of each user and moment: the largest value if several rows share both.

    User 0, an age of 0 and an empty platform are unknown.  Only the feed knows experiment arms.
    """
    known = [F.col("gender"), F.nullif("age", F.lit(0)).alias("age"), F.nullif(tidy("os"), F.lit("")).alias("os")]
    rows = feed.select("user_id", "time", *known, "exp_group").unionByName(
        messages.select("user_id", "time", *known, F.lit(None).cast("int").alias("exp_group"))
    )
    rows = rows.where((F.col("time") >= ntz(since)) & (F.col("user_id") != 0))
    return rows.groupBy("user_id", "time").agg(*[F.max(c).alias(c) for c in ATTRIBUTES])


def _differs(window) -> Column:
    """Whether any attribute differs from that of the row before; true for the first row."""
    same = [F.col(c).eqNullSafe(F.lag(c).over(window)) for c in ATTRIBUTES]
    return F.row_number().over(window).eqNullSafe(1) | ~(same[0] & same[1] & same[2] & same[3])


def attribute_history(feed: DataFrame, messages: DataFrame, since: TimeLike) -> DataFrame:
    """The periods over which a user's attributes stayed the same, to look up what held at a moment.

    An attribute keeps its last known value until a different one, and has its first known value
    before that.  ``valid_to`` is the start of the next period, NULL for the last one.

    Rows that repeat the known values before them within a day go first, day by day.  So putting
    a user's days together takes few rows, however active they are.
    """
    daily = Window.partitionBy("user_id", "date").orderBy("time")
    carried = {c: F.last(c, ignorenulls=True).over(daily) for c in ATTRIBUTES}
    days = observations(feed, messages, since).withColumn("date", event_date()).withColumns(carried)
    days = days.withColumn("_new", _differs(daily)).where("_new").drop("_new", "date")
    by_time = Window.partitionBy("user_id").orderBy("time")
    first = {f"_{c}": F.first(c, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for c in ATTRIBUTES}
    filled = days.withColumns(first).withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(by_time), f"_{c}") for c in ATTRIBUTES})
    periods = filled.withColumn("_new", _differs(by_time)).where("_new")
    return periods.select("user_id", F.col("time").alias("valid_from"), F.lead("time").over(by_time).alias("valid_to"), *ATTRIBUTES)


def activity_before(feed: DataFrame, messages: DataFrame, first: TimeLike, as_of: TimeLike) -> DataFrame:
    """user_id and the set of active dates from ``first`` on, of rows that happened and arrived before ``as_of``."""
    visible = (F.col("time") >= ntz(first)) & (F.col("time") < ntz(as_of)) & (F.col("insert_time") < ntz(as_of)) & (F.col("user_id") != 0)
    days = lambda log: log.where(visible).select("user_id", event_date().alias("date"))
    return days(feed).unionByName(days(messages)).groupBy("user_id").agg(F.collect_set("date").alias("dates"))


def _habits(users: DataFrame, until: dt.date, weeks: int) -> DataFrame:
    """Adds what a forecast at ``until`` looks at: the days since the last active date, and the active dates of the last ``weeks``."""
    day = F.lit(until.isoformat()).cast("date")
    earlier = F.filter("dates", lambda d: d < day)
    recent = F.size(F.filter("dates", lambda d: (d < day) & (d >= F.date_sub(day, 7 * weeks))))
    quiet = F.least(F.date_diff(day, F.array_max(earlier)), F.lit(7 * weeks))
    return users.where(F.size(earlier) > 0).withColumns({"recent": recent, "quiet": F.ceil(F.log2(quiet.cast("double") + 1)).cast("int")})


def return_forecast(feed: DataFrame, messages: DataFrame, first: TimeLike, as_of: TimeLike, weeks: int = 2, weight: float = 5.0) -> DataFrame:
    """Every active user with the chance that they come back in the week from ``as_of`` on.

    Users are compared with those who had the same habits at the start of an earlier week: the
    same number of active dates in the ``weeks`` before, and about as long a pause since.  The
    share of them who came back is pulled toward that of all users by ``weight`` users' worth.
    """
    end = to_day(as_of)
    users = materialize(activity_before(feed, messages, first, as_of))
    starts = [end - dt.timedelta(days=7 * week) for week in range(1, (end - to_day(first)).days // 7 - weeks + 1)]
    cells = ["recent", "quiet"]
    came_back = lambda start: F.exists("dates", lambda d: (d >= F.lit(start.isoformat()).cast("date")) & (d < F.lit((start + dt.timedelta(days=7)).isoformat()).cast("date")))
    past = None
    for start in starts:
        week = _habits(users, start, weeks).select(*cells, came_back(start).cast("double").alias("back"))
        past = week if past is None else past.unionByName(week)
    now = _habits(users, end, weeks)
    if past is None:
        past = now.limit(0).select(*cells, F.lit(0.0).alias("back"))
    past = past.groupBy(*cells).agg(F.sum("back").alias("back"), F.count(F.lit(1)).alias("users"))
    # One row, and one for each pair of habits: both bounded by the number of days.
    overall = past.agg(((F.coalesce(F.sum("back"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("users"), F.lit(0)) + 2)).alias("share"))
    rated = now.join(F.broadcast(past), cells, "left").crossJoin(F.broadcast(overall))
    chance = (F.coalesce("back", F.lit(0.0)) + weight * F.col("share")) / (F.coalesce("users", F.lit(0)) + weight)
    return rated.select("user_id", F.size("dates").alias("active_days"), F.array_max("dates").alias("last_active"), chance.alias("p_return"))
