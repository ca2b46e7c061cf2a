"""Report building blocks: KPI texts, long-format trend rows and outbox parts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import TimeLike, ntz
from feedlens.functions.formatting import integer_text, percent_two_decimals, two_decimals
from feedlens.sources.sinks import csv_body

FEED_PANELS = [("dau", "dau"), ("ctr", "ctr"), ("views", "views"), ("likes", "likes")]

PRODUCT_PANELS = [
    ("dau", "dau"),
    ("ctr", "ctr"),
    ("totals", "views"),
    ("totals", "likes"),
    ("totals", "messages_sent"),
    ("per_user", "views_per_user"),
    ("per_user", "likes_per_user"),
    ("per_user", "messages_per_user"),
]


def feed_report_text(kpis: DataFrame) -> DataFrame:
    """Adds ``text``: yesterday's feed DAU, views, likes and CTR as a fraction."""
    date_text = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("n/a"))
    text = F.concat(
        F.lit("Feed report for "), date_text,
        F.lit(": DAU "), integer_text("dau"),
        F.lit(", views "), integer_text("views"),
        F.lit(", likes "), integer_text("likes"),
        F.lit(", CTR "), two_decimals("ctr"),
    )
    return kpis.withColumn("text", text)


def product_report_text(kpis: DataFrame) -> DataFrame:
    """Adds ``text``: DAU, views, likes, CTR as a percentage and messages sent."""
    text = F.concat(
        F.lit("Product report for yesterday: DAU "), integer_text("dau"),
        F.lit(", views "), integer_text("views"),
        F.lit(", likes "), integer_text("likes"),
        F.lit(", CTR "), percent_two_decimals("ctr"),
        F.lit(", messages sent "), integer_text("messages_sent"),
    )
    return kpis.withColumn("text", text)


def trend_series(daily: DataFrame, panels: Sequence[tuple[str, str]], ids: Sequence[str] = ("date",)) -> DataFrame:
    """Long rows (panel, series, date, value) for charting daily figures; NULL stays NULL."""
    series = [s for _, s in panels]
    wide = daily.select(*ids, *[F.col(s).cast("double").alias(s) for s in series])
    long = wide.unpivot(list(ids), series, "series", "value")
    panel = None
    for p, s in panels:
        panel = F.when(F.col("series") == s, F.lit(p)) if panel is None else panel.when(F.col("series") == s, F.lit(p))
    return long.select(panel.alias("panel"), "series", *ids, "value")


def text_part(texts: DataFrame, report: str, as_of: TimeLike | None, seq: int, name: str = "summary") -> DataFrame:
    """An outbox part holding a message text (``texts`` has a ``text`` column, and ``as_of`` if not given)."""
    as_of_col = ntz(as_of) if as_of is not None else F.col("as_of")
    return texts.select(
        F.lit(report).alias("report"), as_of_col.alias("as_of"), F.lit(seq).alias("seq"),
        F.lit("text").alias("kind"), F.lit(name).alias("name"), F.col("text").alias("body"),
    )


def table_part(
    rows: DataFrame, report: str, as_of: TimeLike | None, seq: int, kind: str, name: str, order_by: Sequence[str]
) -> DataFrame:
    """An outbox part holding a table as CSV text with a header.

    Without ``as_of`` the rows carry an ``as_of`` column and one part is made per value.
    """
    if as_of is None:
        bodies = csv_body(rows, order_by, group_by=["as_of"])
        as_of_col = F.col("as_of")
    else:
        bodies = csv_body(rows, order_by)
        as_of_col = ntz(as_of)
    return bodies.select(
        F.lit(report).alias("report"), as_of_col.alias("as_of"), F.lit(seq).alias("seq"),
        F.lit(kind).alias("kind"), F.lit(name).alias("name"), "body",
    )
