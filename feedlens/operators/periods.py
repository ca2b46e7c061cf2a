"""Period filters written as half-open timestamp ranges, so they reach the parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, floor_to_slot, ntz, to_datetime, to_day


def day_bounds(start: TimeLike, end: TimeLike) -> tuple[dt.datetime, dt.datetime]:
    """[start 00:00, day after end 00:00) for calendar days start..end, both included."""
    first = to_day(start)
    last = to_day(end)
    return (
        dt.datetime(first.year, first.month, first.day),
        dt.datetime(last.year, last.month, last.day) + dt.timedelta(days=1),
    )


LOG_DATE = "log_date"


def _prune(df: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Also filter a date-partitioned log's ``log_date`` so whole partitions are skipped."""
    if LOG_DATE not in df.columns:
        return df
    last = (hi - dt.timedelta(microseconds=1)).date()
    return df.where(F.col(LOG_DATE).between(F.lit(lo.date().isoformat()).cast("date"), F.lit(last.isoformat()).cast("date")))


def between_dates(df: DataFrame, start: TimeLike, end: TimeLike, time: str = "time") -> DataFrame:
    """Rows whose calendar date lies in [start, end], both ends included."""
    lo, hi = day_bounds(start, end)
    return _prune(df, lo, hi).where((F.col(time) >= ntz(lo)) & (F.col(time) < ntz(hi)))


def yesterday(as_of: TimeLike) -> dt.date:
    """The calendar day before the report time."""
    return to_datetime(as_of).date() - dt.timedelta(days=1)


def trailing_window(as_of: TimeLike, days: int) -> tuple[dt.date, dt.date]:
    """The ``days`` complete days that end yesterday."""
    last = yesterday(as_of)
    return last - dt.timedelta(days=days - 1), last


def previous_day(df: DataFrame, as_of: TimeLike, time: str = "time") -> DataFrame:
    """Rows dated the day before ``as_of``."""
    day = yesterday(as_of)
    return between_dates(df, day, day, time)


def trailing_days(df: DataFrame, as_of: TimeLike, days: int, time: str = "time") -> DataFrame:
    """Rows of the ``days`` complete days before ``as_of``."""
    first, last = trailing_window(as_of, days)
    return between_dates(df, first, last, time)


def closed_slot_bounds(as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None) -> tuple[dt.datetime, dt.datetime]:
    """[since, start of the open slot); ``since`` defaults to yesterday 00:00."""
    end = floor_to_slot(as_of, minutes)
    start = to_datetime(since) if since is not None else dt.datetime.combine(yesterday(as_of), dt.time())
    return start, end


def closed_slots(df: DataFrame, as_of: TimeLike, minutes: int = 15, since: TimeLike | None = None, time: str = "time") -> DataFrame:
    """Rows from ``since`` (yesterday 00:00 by default) up to, not including, the open slot."""
    lo, hi = closed_slot_bounds(as_of, minutes, since)
    return _prune(df, lo, hi).where((F.col(time) >= ntz(lo)) & (F.col(time) < ntz(hi)))


def select_arms(df: DataFrame, arms, column: str = "exp_group") -> DataFrame:
    """Rows of the given experiment arms; NULL arms never match."""
    return df.where(F.col(column).isin(list(arms)))
