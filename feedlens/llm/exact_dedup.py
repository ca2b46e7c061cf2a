"""Exact deduplication of texts, split into heavy hitters and the rest.

A bounded Misra-Gries style sketch names the digests that may be frequent.  Their
winners are counted exactly and broadcast, so the copies of a text that fills a third
of a corpus are settled where they are read.  All other digests meet in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import fresh, lower_ascii, written

#: Digests broadcast at most, and counters in each sketch.
HEAVY_DIGESTS = 1_000
SKETCH_COUNTERS = 8_192
SKETCH_GROUPS = 32


def frequent_fingerprints(digests: DataFrame, heavy: int = HEAVY_DIGESTS) -> DataFrame:
    """At most ``heavy`` fingerprints that contain every one making up more than a small share of rows."""
    states = digests.groupBy((F.spark_partition_id() % SKETCH_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(fingerprint, {SKETCH_COUNTERS})").alias("state")
    )
    top = states.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(state, {SKETCH_COUNTERS}), {heavy})").alias("top"))
    return top.select(F.explode("top").alias("hit")).where("hit.count > 1 AND hit.item IS NOT NULL").select("hit.item")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty.  The row
    with the largest id stays.  Rows that repeat that id with an equal text name the same
    document and are all marked kept.  NULL ids lose to any other; a group of NULL ids
    only has a NULL keep_id and keeps its rows.  An empty table gives an empty result.
    """
    digests = written(
        docs.select(F.col(id_col).alias("doc_id"), F.sha2(lower_ascii(F.col(text_col)), 256).alias("text_sha256"))
        .withColumn("fingerprint", F.xxhash64("text_sha256")),
        "digests",
    )
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = F.broadcast(frequent_fingerprints(digests).withColumnRenamed("item", "fingerprint"))
    winners = written(digests.join(candidates, "fingerprint", "left_semi").groupBy("text_sha256").agg(*winner), "winners")
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    heavy = marked.where("group_size IS NOT NULL")
    rest = digests.join(F.broadcast(winners), "text_sha256", "left_anti")
    light = rest.join(rest.groupBy("text_sha256").agg(*winner), "text_sha256")
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"]
    return heavy.select(*columns).unionAll(light.select(*columns))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each group of equal texts: the one with the largest id.

    Rows that repeat an id with an equal text are copies too, so one of them stays.
    """
    decisions = exact_duplicates(docs, id_col, text_col)
    digest, keep = fresh(docs, "text_sha256"), fresh(docs, "keep_id")
    kept = decisions.where("kept").select(F.col("doc_id").alias(keep), F.col("text_sha256").alias(digest)).distinct()
    hashed = docs.withColumn(digest, F.sha2(lower_ascii(F.col(text_col)), 256))
    same = hashed[digest].eqNullSafe(kept[digest]) & hashed[id_col].eqNullSafe(kept[keep])
    return hashed.join(kept, same, "left_semi").dropDuplicates([digest, id_col]).drop(digest)
