"""Session settings and the shared folders jobs write to.

Outputs go under ``spark.feedlens.output.dir`` (falling back to the warehouse folder), and lineage
is cut in the shared folder that ``spark.checkpoint.dir`` names.  Both are read from the session.
On a cluster, jobs refuse to fall back to a warehouse folder on one machine's disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.feedlens.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
EVENT_DATE_KEY = "spark.feedlens.log.event.date"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Stream state grows with the users of open slots, so it lives on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "feedlens", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE, skew joins, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _set_by_user(spark: SparkSession, key: str) -> bool:
    """Whether the application was started with ``key``, rather than left to Spark's default."""
    return spark.sparkContext.getConf().contains(key)


def event_date_column(spark: SparkSession) -> str | None:
    """The logs' partition column of event dates, if the session names one."""
    return _conf(spark, EVENT_DATE_KEY)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs publish (outbox, results, stores, exports)."""
    root = _conf(spark, OUTPUT_DIR_KEY)
    if not root:
        warehouse = _conf(spark, "spark.sql.warehouse.dir")
        if not _set_by_user(spark, "spark.sql.warehouse.dir") and warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_KEY} to a folder that all executors share")
        root = warehouse.rstrip("/") + "/feedlens"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the output root."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set from the output root only when the session names none."""
    root = _conf(spark, CHECKPOINT_DIR_KEY)
    if not root:
        root = output_path(spark, "_checkpoints")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
