"""What the corpus operators share: table access, text rules and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import checkpoint_root

#: Texts that a task holds at once when it works on raw bytes.
BLOCK_ROWS = 1_000
BLOCK_BYTES = 4_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir``, read by Spark from whatever store holds it."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character untouched; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder, never used before."""
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage in storage that outlives executors, so later stages never
    repeat the work behind it.  The folder is scratch space: clear it after the job.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Frees the disk that a query's shuffles took as soon as it has ended, for queries that run inside."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or the first variation of it that no column of ``df`` has (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", rows: int = BLOCK_ROWS, size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Arrow batches cut into blocks of bounded text: rows, the texts' UTF-8 bytes, and the end of each text.

    A block holds up to ``rows`` rows and ``size`` bytes, or one longer text.
    """
    for batch in batches:
        texts = batch.column(column)
        texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            within = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
            end = min(max(within, start + 1), start + rows, len(texts))
            yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start + 1 : end + 1] - offsets[start]
            start = end


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit fingerprint of each word of a buffer of texts; A-Z count as a-z.

    Words are runs of bytes other than space, tab, newline, vertical tab, form feed and
    carriage return, and end with their text.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~space
    first[1:] &= space[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = ~space[begins]
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return starts, stops, np.zeros(0, np.uint64)
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    powers = _powers(int((stops - starts).max()))
    place = np.zeros(len(data), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    place[space] = 0
    terms = np.where(space, np.uint64(0), BYTE_CODES[lower] * powers[place])
    return starts, stops, mixed(np.add.reduceat(terms, starts) + (stops - starts).astype(np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random-looking odd code for each byte.
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _powers(count: int) -> np.ndarray:
    """The first ``count`` odd multipliers of a fixed sequence, one for each place in a word."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
