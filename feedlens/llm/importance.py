"""Importance resampling: draw the documents that look most like a target collection.

Words and word pairs fall into hash buckets.  A bucket gains weight where the target holds it
more often than the documents do.  A document's weight is the mean gain of its features, and
random noise added to it turns the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from feedlens.llm.common import text_blocks, written

#: Words are runs of digits, lower-case letters and anything beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000


def word_splitter() -> PreTokenizer:
    """Splits a text into its words, each with its offsets; needs no training."""
    return Split(Regex(WORDS), "removed", invert=True)


def text_buckets(text: bytes, splitter: PreTokenizer, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each word and each pair of neighbours.

    A pair counts as both words joined by one space, whatever stands between them.
    """
    text = text.lower()
    # One character for each byte, so that offsets count bytes.  All parts of letters beyond ASCII stay word characters.
    offsets = [span for _, span in splitter.pre_tokenize_str(text.decode("latin-1"))]
    single = [crc32(text[start:end]) for start, end in offsets]
    pairs = [crc32(text[start:end], crc32(b" ", before)) for before, (start, end) in zip(single, offsets[1:])]
    return len(offsets), np.array(single + pairs, np.uint32) % buckets


def with_buckets(texts: DataFrame, buckets: int) -> DataFrame:
    """Replaces the column text by n_words and the features' buckets, 16-bit numbers in a binary column."""
    fields = {field.name: field.dataType.simpleString() for field in texts.drop("text").schema.fields}

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for block, data, ends in text_blocks(batches):
            found = [text_buckets(data[start:end].tobytes(), splitter, buckets) for start, end in zip([0, *ends[:-1]], ends)]
            counts, packed = pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype("<u2").tobytes() for _, b in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*[block.column(name) for name in fields], counts, packed], [*fields, "n_words", "buckets"])

    schema = ", ".join([*[f"`{name}` {kind}" for name, kind in fields.items()], "n_words long", "buckets binary"])
    return texts.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(split, schema)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column("buckets"):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # One row for each bucket.
    for bucket, n in features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target, rounded down; every bucket counts once more."""
    s_total, t_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = [((t + 1) * s_total) / ((s + 1) * t_total) for s, t in zip(source.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def importance_draw(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each row of ``docs``; drawn documents have a rank.

    Of the documents with at least ``min_words`` words, the ``percent`` percent with the highest
    scores are drawn, ranked from 1, ties to the smaller id.  A NULL text is empty; texts without
    words have weight 0.  Rows that repeat an id share its noise, and NULL ids share one
    too; NULL ids come last in ties.  Without target texts, rare words gain most.
    """
    if not 1 <= buckets <= 65_536:
        raise ValueError("buckets must lie between 1 and 65,536")
    text = F.col(text_col).alias("text")
    features = written(with_buckets(docs.select(F.col(id_col).alias("doc_id"), text), buckets), "buckets")
    gains = bucket_gains(histogram(features, buckets), histogram(with_buckets(target.select(text), buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u2") for value in batch.column("buckets")]
            counts = pa.array([len(b) for b in found], pa.int64())
            weights = pa.array([int(gains[b].sum()) // len(b) if len(b) else 0 for b in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), counts, weights], ["doc_id", "n_words", "n_features", "weight"])

    kind = features.schema["doc_id"].dataType.simpleString()
    weighed = features.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
    return ranked(scored.withColumn("long_enough", F.col("n_words") >= min_words), percent).select("doc_id", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Adds the rank of the ``percent`` percent highest scores among rows that are long enough; NULL for all others.

    All rows are sorted by ranges over all tasks.  A row's place is its place within its range
    plus the sizes of the ranges before, so no task sees all rows.
    """
    order = [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("doc_id")]
    rows = written(scored.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "scores")
    # The upper bits of the place number the range, the lower 33 count its rows.
    rows = rows.withColumn("range", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND(2**33 - 1))
    sizes = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.count_if("long_enough").alias("eligible"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("eligible").over(Window.partitionBy()).alias("eligible"))
    # One row for each range, of which there are as many as shuffle partitions.
    placed = rows.join(F.broadcast(starts), "range").withColumn("rank", F.col("start") + F.col("place") + 1)
    return placed.withColumn("rank", F.when(F.col("rank") <= F.floor(F.col("eligible") * percent / 100), F.col("rank")))
