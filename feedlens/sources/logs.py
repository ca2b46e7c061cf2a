"""Validated scans of the event logs and the experiment registry.

A scan first compares the stored schema with the declared one (a metadata read,
no rows), then projects the declared columns so Catalyst can prune the rest
and push filters into the parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import LIKE, VIEW, ntz
from feedlens.sources import schemas


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it in an incompatible type."""


_WIDENING = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.LongType, T.IntegerType),
    T.StringType: (T.StringType,),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.DateType: (T.DateType,),
}


def compatible(stored: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``stored`` convert to ``declared`` without loss."""
    allowed = _WIDENING.get(type(declared))
    if allowed is None:
        return stored == declared
    return isinstance(stored, allowed)


def check_schema(stored: T.StructType, declared: T.StructType, table: str = "table") -> None:
    """Raise :class:`SchemaMismatch` listing every missing or incompatible column."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not compatible(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


# The column that names a row's event date, where a log is stored in partitions of it.
LOG_DATE = "log_date"


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, table: str = "table", event_date: str | None = None
) -> DataFrame:
    """Read a parquet table, check it against ``declared`` and return those columns.

    ``event_date`` names a partition column that holds the date of each row's event time.  It is
    kept as ``log_date``, and period filters then skip whole partitions.  Never name an arrival
    date: rows that arrive on a later day would be lost.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, table)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    if event_date:
        cols.append(F.col(event_date).cast("date").alias(LOG_DATE))
    return df.select(cols)


def read_feed(spark: SparkSession, path: str, event_date: str | None = None) -> DataFrame:
    """The feed log with its declared columns."""
    return read_declared(spark, path, schemas.FEED_LOG, "feed_actions", event_date)


def read_messages(spark: SparkSession, path: str, event_date: str | None = None) -> DataFrame:
    """The message log with its declared columns, the receiver renamed ``receiver_id``."""
    df = read_declared(spark, path, schemas.MESSAGE_LOG, "message_actions", event_date)
    return df.withColumnRenamed("reciever_id", "receiver_id")


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    """The experiment registry with its declared columns."""
    return read_declared(spark, path, schemas.EXPERIMENTS, "experiments")


# Valid rows are dated on or after this day; earlier times come from reset device clocks.
EARLIEST_VALID_TIME = "2000-01-01 00:00:00"


@dataclass
class ScanResult:
    """All rows with the ``reason`` of their first failed check (NULL if none), and every possible reason."""

    tagged: DataFrame
    reasons: list[str]

    @property
    def valid(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).drop("reason")

    def counted_quarantine(self) -> tuple[DataFrame, Observation]:
        """The rows that failed a check, and the rows of each outcome, counted while the first are written."""
        observed = Observation()
        counts = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in self.reasons]
        rows = self.tagged.observe(observed, F.count_if(F.col("reason").isNull()).alias("valid"), *counts)
        return rows.where(F.col("reason").isNotNull()), observed


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _scan(df: DataFrame, checks: list[tuple[str, Column]]) -> ScanResult:
    return ScanResult(df.withColumn("reason", _first_failure(checks)), [reason for reason, _ in checks])


def feed_checks() -> list[tuple[str, Column]]:
    """Row checks of the feed log, in the order a failure is reported."""
    return [
        ("reset_clock", F.col("time") >= ntz(EARLIEST_VALID_TIME)),
        ("unknown_user", F.col("user_id") > 0),
        ("bad_action", F.col("action").isin(VIEW, LIKE)),
    ]


def message_checks() -> list[tuple[str, Column]]:
    """Row checks of the message log, in the order a failure is reported."""
    return [
        ("reset_clock", F.col("time") >= ntz(EARLIEST_VALID_TIME)),
        ("no_receiver", F.col("receiver_id").isNotNull()),
    ]


def scan_feed(spark: SparkSession, path: str) -> ScanResult:
    """Schema-checked feed scan split into valid and quarantined rows."""
    return _scan(read_feed(spark, path), feed_checks())


def scan_messages(spark: SparkSession, path: str) -> ScanResult:
    """Schema-checked message scan split into valid and quarantined rows."""
    return _scan(read_messages(spark, path), message_checks())
