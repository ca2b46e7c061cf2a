"""Sinks: CSV exports, the report outbox and partitioned result tables.

Every sink is idempotent: a rerun overwrites the partitions (or the file) it
produced, so retries after a lost executor or a failed run never duplicate rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import TimeLike, to_datetime
from feedlens.session import checkpoint_root
from feedlens.sources import schemas

RUN_KEY_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], compact: bool = True, max_records_per_file: int = 5_000_000) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    ``compact=True`` gathers each partition into one file, for tables whose
    partitions are small by design (report runs, experiments, metrics).  For
    data-sized tables pass ``compact=False``: every task then writes its own
    files, so no partition value is funnelled through a single task.
    """
    out = df.repartition(*partition_cols) if compact else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", int(max_records_per_file))
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, **partition: str) -> None:
    """Overwrite one partition of the table at ``path`` with ``df``, also when ``df`` has no rows."""
    folder = "/".join([path, *[f"{column}={value}" for column, value in partition.items()]])
    df.drop(*partition).write.mode("overwrite").parquet(folder)


def _has_data(path: str, spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert_by_slot(spark: SparkSession, new_rows: DataFrame, path: str, keys: list[str]) -> None:
    """Replace rows with the same ``keys`` in a date-partitioned table, keeping all others.

    Only the dates present in ``new_rows`` are rewritten.  The merged rows are
    checkpointed first (in the shared checkpoint folder), because a partition
    cannot be overwritten while the same job is still reading it.
    """
    checkpoint_root(spark)
    fresh = new_rows.withColumn("date", F.to_date("slot"))
    if _has_data(path, spark):
        # Read by three branches below, so worked out once.
        fresh = fresh.checkpoint(eager=True)
        dates = fresh.select("date").distinct()
        stored = spark.read.parquet(path).join(F.broadcast(dates), "date", "left_semi")
        kept = stored.join(fresh.select(*keys), keys, "left_anti").select(*fresh.columns)
        merged = kept.unionByName(fresh).checkpoint(eager=True)
    else:
        merged = fresh
    write_partitions(merged, path, ["date"])


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned result table back with the declared column types."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Export a bounded report table (a ranking, a trend) as one CSV file with a header.

    The folder at ``path`` holds a single part file; a rerun replaces it.  Doubles
    are written in their shortest round-trip form and NULL as an empty field.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV back with its header and declared types."""
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)


def _csv_field(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        text = c.cast("string")
    needs_quotes = text.rlike('[",\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_body(df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()) -> DataFrame:
    """One CSV text (header line plus one line per row, in ``order_by`` order) per group.

    Meant for report parts whose size is bounded by the report itself (days x
    series, top-k rows); it concatenates each group's rows into a single value.
    """
    fields = [f for f in df.schema.fields if f.name not in group_by]
    header = ",".join(f.name for f in fields)
    line = F.concat_ws(",", *[_csv_field(F.col(f.name), f.dataType) for f in fields])
    keyed = df.select(*group_by, F.struct(*[F.col(c) for c in order_by], line.alias("line")).alias("entry"))
    grouped = keyed.groupBy(*group_by) if group_by else keyed.groupBy()
    lines = F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["line"])
    rows = F.when(F.size(lines) > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(F.lit(""))
    body = F.concat(F.lit(header + "\n"), rows)
    out = grouped.agg(F.coalesce(body, F.lit(header + "\n")).alias("body"))
    if not group_by:
        # An empty input still yields the header-only body.
        out = out.select(F.coalesce(F.col("body"), F.lit(header + "\n")).alias("body"))
    return out


def outbox_rows(parts: DataFrame) -> DataFrame:
    """Shape report parts as outbox rows with the declared column types."""
    return parts.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.OUTBOX.fields])


def publish(parts: DataFrame, outbox_path: str) -> None:
    """Publish report parts to the outbox, replacing each (report, as_of) partition whole.

    ``parts`` carries the outbox columns; ``seq`` keeps the delivery order.
    """
    rows = outbox_rows(parts).withColumn("run", F.date_format(F.col("as_of"), RUN_KEY_FORMAT))
    write_partitions(rows.select("report", "run", "as_of", "seq", "kind", "name", "body"), outbox_path, ["report", "run"])


def publish_run(parts: DataFrame, outbox_path: str, report: str, as_of: TimeLike) -> None:
    """Publish one run of a report that may have no parts; earlier parts of the same run go."""
    rows = outbox_rows(parts).select("as_of", "seq", "kind", "name", "body")
    replace_partition(rows.coalesce(1), outbox_path, report=report, run=to_datetime(as_of).strftime("%Y-%m-%dT%H-%M-%S"))


def read_outbox(spark: SparkSession, outbox_path: str, report: str | None = None, as_of=None) -> DataFrame:
    """Outbox rows, optionally of one report and run.

    With both given, only that partition's folder is listed and read.
    """
    if report is not None and as_of is not None:
        run = to_datetime(as_of).strftime("%Y-%m-%dT%H-%M-%S")
        df = spark.read.option("basePath", outbox_path).parquet(f"{outbox_path}/report={report}/run={run}")
    else:
        df = spark.read.parquet(outbox_path)
        if report is not None:
            df = df.where(F.col("report") == F.lit(report))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.OUTBOX.fields])
