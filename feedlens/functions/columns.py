"""Column expressions for event metrics: ratios, action flags, calendar dates and slots."""

from __future__ import annotations

import datetime as dt
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = Union[str, dt.datetime, dt.date]

VIEW = "view"
LIKE = "like"


def as_column(value) -> Column:
    """Return ``value`` unchanged when it is a Column, else a literal."""
    return value if isinstance(value, Column) else F.lit(value)


def ratio(numerator, denominator) -> Column:
    """Floating-point ratio that is NULL when the denominator is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_view(action: str = "action") -> Column:
    """True for rows whose action is exactly ``view``; case and white space matter."""
    return F.col(action) == F.lit(VIEW)


def is_like(action: str = "action") -> Column:
    """True for rows whose action is exactly ``like``."""
    return F.col(action) == F.lit(LIKE)


def views(action: str = "action") -> Column:
    """Aggregate: number of view rows."""
    return F.count_if(is_view(action))


def likes(action: str = "action") -> Column:
    """Aggregate: number of like rows."""
    return F.count_if(is_like(action))


def tidy(text) -> Column:
    """Text with A-Z lower-cased and outer spaces removed, so that spellings of one platform agree."""
    text = F.col(text) if isinstance(text, str) else text
    return F.trim(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def to_datetime(value: TimeLike) -> dt.datetime:
    """Parse a report time given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip())


def to_day(value: TimeLike) -> dt.date:
    """Parse a calendar day given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip()[:10])


def ntz(value: TimeLike) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with the logs stay pushable to the scan."""
    text = to_datetime(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def day_literal(value: TimeLike) -> Column:
    """A DATE literal."""
    return F.lit(to_day(value).isoformat()).cast("date")


def event_date(time: str = "time") -> Column:
    """Calendar date of an event time."""
    return F.to_date(F.col(time))


def slot_start(time: str = "time", minutes: int = 15) -> Column:
    """Start of the tumbling slot holding ``time``; keeps the timestamp type."""
    return F.window(F.col(time), f"{minutes} minutes").start


def floor_to_slot(value: TimeLike, minutes: int = 15) -> dt.datetime:
    """Start of the slot holding a report time (the first slot that is still open)."""
    t = to_datetime(value)
    midnight = t.replace(hour=0, minute=0, second=0, microsecond=0)
    elapsed = int((t - midnight).total_seconds() // (minutes * 60))
    return midnight + dt.timedelta(minutes=minutes * elapsed)


def hour_minute(slot: str = "slot") -> Column:
    """24-hour ``HH:mm`` label of a slot start."""
    return F.date_format(F.col(slot), "HH:mm")



_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock time.

    Epoch arithmetic instead of a cast, so the result does not depend on the
    session time zone (a cast would shift times, or fold them at daylight-saving
    changes).
    """
    c = F.col(c) if isinstance(c, str) else c
    return ((c - F.expr(_EPOCH)).cast("decimal(20,6)") * F.lit(1000000)).cast("long")


def wall_clock_instant(c) -> Column:
    """A TIMESTAMP_NTZ wall-clock time as the TIMESTAMP instant with the same UTC reading.

    Watermarks need TIMESTAMP columns.
    """
    return F.timestamp_micros(wall_clock_micros(c))


def instant_wall_clock(c) -> Column:
    """The inverse of :func:`wall_clock_instant`: the UTC reading of an instant as TIMESTAMP_NTZ."""
    c = F.col(c) if isinstance(c, str) else c
    seconds = (F.unix_micros(c) / F.lit(1000000)).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
