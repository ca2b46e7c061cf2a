"""Live alerting: score each newly closed slot against the stored slots before it.

The slot table written by the slot stream is itself read as a stream.  Each
micro-batch (``foreachBatch``) upserts its slots into a slot store, scores the
new series rows against the ``n - 1`` stored rows before them, upserts the
scores and publishes an alert message per flagged metric and slot to an
alert outbox partitioned by date (one row per slot and metric).  Every
write replaces whole partitions, so a batch replayed after a failure writes
the same rows again and nothing is duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import anomaly
from feedlens.sources.sinks import upsert_by_slot
from feedlens.streaming.slots import SLOT_TABLE


def score_new_slots(store: DataFrame, new_slots: DataFrame, n: int, trees: int, seed: int, threshold: float = 0.5) -> DataFrame | None:
    """Scores of the new slots' series rows against the ``n - 1`` series rows before the first of them.

    None when the new slots hold no series row (no views or no messages sent).
    """
    def series_rows(df: DataFrame) -> DataFrame:
        return df.where((F.col("views") > 0) & (F.col("messages_sent") > 0)).withColumn(
            "ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double"))
        )

    fresh = series_rows(new_slots)
    first = fresh.agg(F.min("slot")).collect()[0][0]
    if first is None:
        return None
    history = series_rows(store).where(F.col("slot") < F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz"))
    history = history.orderBy(F.col("slot").desc()).limit(n - 1)
    slots = history.select(*fresh.columns).unionByName(fresh)
    series = anomaly.metric_series(slots)
    scored = anomaly.isolation_scores(series, n, trees, threshold, seed)
    dev = anomaly.deviation(series).select("metric", "slot", "deviation")
    return scored.join(fresh.select("slot"), "slot", "left_semi").join(dev, ["metric", "slot"], "left")


def alert_batch(spark: SparkSession, batch: DataFrame, store_path: str, scores_path: str, outbox_path: str, n: int = 20, trees: int = 10, seed: int = 42, threshold: float = 0.5) -> None:
    """Process one micro-batch of newly closed slots."""
    new_slots = batch.select(*SLOT_TABLE.fieldNames()).dropDuplicates(["slot"]).checkpoint(eager=True)
    if new_slots.isEmpty():
        return
    upsert_by_slot(spark, new_slots, store_path, ["slot"])
    store = spark.read.parquet(store_path).drop("date")
    scored = score_new_slots(store, new_slots, n, trees, seed, threshold)
    if scored is None:
        return
    scores = scored.checkpoint(eager=True)
    upsert_by_slot(spark, scores.select("metric", "slot", "value", "score", "is_alert"), scores_path, ["metric", "slot"])
    messages = anomaly.alert_messages(scores, keep_slot=True)
    order = F.create_map(*[x for i, (m, _) in enumerate(anomaly.SLOT_METRICS) for x in (F.lit(m), F.lit(i))])
    flagged = messages.select(
        F.lit("stream_alerts").alias("report"),
        (F.col("slot") + F.expr("INTERVAL 15 MINUTES")).alias("as_of"),
        order[F.col("metric")].cast("int").alias("seq"),
        F.lit("text").alias("kind"),
        F.col("metric").alias("name"),
        F.col("text").alias("body"),
        "slot",
    )
    if not flagged.isEmpty():
        upsert_by_slot(spark, flagged, outbox_path, ["slot", "name"])


def run_alert_stream(
    spark: SparkSession,
    slot_table: str,
    store_path: str,
    scores_path: str,
    outbox_path: str,
    checkpoint: str,
    n: int = 20,
    trees: int = 10,
    seed: int = 42,
    trigger: dict | None = None,
    wait: bool = True,
    threshold: float = 0.5,
):
    """Start (or resume) live scoring of the slots appended to ``slot_table``.

    ``trigger`` defaults to processing what is available and stopping; pass
    ``{"processingTime": "15 minutes"}`` to check every slot as it closes.
    """
    from feedlens.session import checkpoint_root

    checkpoint_root(spark)
    slots = spark.readStream.schema(SLOT_TABLE).parquet(slot_table)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        alert_batch(spark, batch, store_path, scores_path, outbox_path, n, trees, seed, threshold)

    query = (
        slots.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if wait:
        query.awaitTermination()
    return query
