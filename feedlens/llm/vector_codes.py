"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers and repeat a lot.  So each dimension gets a dictionary of its
distinct values, and a table with the squared difference of every value to all entries.  A
part's distances are then rows gathered from these tables by dictionary code, and added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import fresh, written
from feedlens.llm.integer_vectors import integer_vectors
from feedlens.llm.top_products import integers


@dataclass
class CompressedVectors:
    """Codes and errors of each vector, and the codebooks (part, entry, position) behind them."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all codebook entries, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as (row, part, position); zeros fill up the last part."""
    width = -(-vectors.shape[1] // parts)
    filled = np.zeros((len(vectors), parts * width), np.int64)
    filled[:, : vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), parts, width)


def nearest_entries(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties to the lower number), and each row's squared distances summed."""
    codes, errors = np.empty(values.shape[:2], np.int64), np.zeros(len(values), np.int64)
    for part, entries in enumerate(codebooks):
        distances = np.zeros((len(values), len(entries)), np.int64)
        for place in range(values.shape[2]):
            dictionary, code = np.unique(values[:, part, place], return_inverse=True)
            table = (dictionary[:, None] - entries[None, :, place]) ** 2
            distances += table[code]
        codes[:, part] = distances.argmin(axis=1)
        errors += distances.min(axis=1)
    return codes, errors


def moved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the parts nearest to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's number of parts for each entry (last column), and their sums for each position."""
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            values = in_parts(integers(batch.column("vector")), parts) if batch.num_rows else np.zeros((0, parts, width), np.int64)
            codes, _ = nearest_entries(values, codebooks)
            for part in range(parts):
                total[part, :, width] += np.bincount(codes[:, part], minlength=entries)
                for place in range(width):
                    # Exact: sums of a batch stay far below 2^53.
                    total[part, :, place] += np.bincount(codes[:, part], values[:, part, place], entries).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total.ravel()[used], pa.int64())], ["cell", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    # As many rows as the codebooks have numbers.
    for cell, total in rows.select("vector").mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    sums = sums.reshape(parts, entries, width + 1)
    count = sums[:, :, width:]
    return np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()
) -> CompressedVectors:
    """Codes of every usable vector: vec_id, code (an entry number for each part), error, and the columns ``keep``.

    Components count as floor(``scale`` * x).  The codebooks start as the parts of the vectors
    with the ``entries`` smallest ids (all, if fewer) and move ``rounds`` times to the means of
    what is nearest to them.  Vectors that are NULL, empty, not finite or of another length than
    most have no row; rows that repeat an id each have one, NULL ids too.  If ``parts`` doesn't
    divide a vector's length, zeros fill it up.
    """
    if not 1 <= entries <= 256:
        raise ValueError("entries must lie between 1 and 256, so that a code fits in a byte")
    rows = written(integer_vectors(vectors, id_col, vector_col, scale, keep), "integers")
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").toArrow()["vector"]
    codebooks = in_parts(integers(first), parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = moved(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(in_parts(integers(batch.column("vector")), parts), codebooks)
                packed = pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())
                others = [batch.column(name) for name in names]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), packed, pa.array(errors), *others], ["vec_id", "code", "error", *names])

    names = list(keep)
    kept = "".join(f", `{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[2:])
    return CompressedVectors(rows.mapInArrow(encode, f"vec_id long, code binary, error long{kept}"), codebooks)


def with_group_errors(codes: DataFrame, group: str, name: str = "group_error") -> DataFrame:
    """Adds ``name``: the errors summed over all rows with the same ``group``; NULLs are one group.

    A sum beyond 64 bits is NULL.  Errors are summed before they are joined, so a group that
    holds most rows is no burden to any task.
    """
    key = fresh(codes, "_group")
    codes = written(codes, "codes")
    sums = codes.groupBy(F.col(group).alias(key)).agg(F.try_sum("error").alias(name))
    return codes.join(sums, codes[group].eqNullSafe(sums[key])).drop(key)
