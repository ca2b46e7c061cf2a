"""Exact top-k search by inner product over vectors of whole numbers.

Vectors are compared in descending length.  A rotation fitted by singular value decomposition
moves most of their length into the first components, so a partial sum over these, and the
lengths of what is left (Cauchy-Schwarz), bound a product from above.  Pairs whose bound stays
below the k-th best product known for the query are given up early; the others are compared
exactly.  No answer is lost, whatever the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import written
from feedlens.llm.integer_vectors import integer_vectors

#: Vectors that the rotation is fitted on, and longest vectors that give each query its first bound.
SAMPLE_SIZE = 10_000
LEADERS = 2_000
#: Vectors and queries that a task holds at once, and vectors compared in one step.
SHARD = 4_000
QUERY_BLOCK = 2_000
STEP = 500
#: Pairs whose exact products are worked out together.
PAIRS = 100_000

RESULT = "query_id long, rank int, vec_id long, score long"


@dataclass
class Rotated:
    """Vectors in rotated axes, and the length of what follows each cut."""

    axes: np.ndarray
    left: dict[int, np.ndarray]

    def take(self, rows) -> Rotated:
        return Rotated(self.axes[rows], {cut: left[rows] for cut, left in self.left.items()})


def cuts(width: int) -> list[int]:
    """After how many components a product is bounded again: none, an eighth, a third, all."""
    return sorted({0, max(1, width // 8), max(1, width // 3), width})


def rotate(vectors: np.ndarray, rotation: np.ndarray) -> Rotated:
    axes = vectors @ rotation
    return Rotated(axes, {cut: np.sqrt((axes[:, cut:] ** 2).sum(axis=1)) for cut in cuts(axes.shape[1])})


def promising(queries: Rotated, vectors: Rotated, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query row, vector row) whose inner product may reach the query's ``least``."""
    rows, columns, start = np.arange(len(queries.axes)), np.arange(len(vectors.axes)), 0
    total = np.zeros((len(rows), len(columns)))
    # More than rounding can change in a product.
    margin = 1e-6 + 1e-9 * queries.left[0].max(initial=0) * vectors.left[0].max(initial=0)
    for cut in cuts(queries.axes.shape[1]):
        total += queries.axes[rows, start:cut] @ vectors.axes[columns, start:cut].T
        may = total + np.outer(queries.left[cut][rows], vectors.left[cut][columns]) >= least[rows, None] - margin
        some, of = may.any(axis=1), may.any(axis=0)
        rows, columns, start = rows[some], columns[of], cut
        total, may = total[np.ix_(some, of)], may[np.ix_(some, of)]
    at, by = np.nonzero(may)
    return rows[at], columns[by]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner product of each row of ``left`` with the same row of ``right``."""
    blocks = [np.einsum("ij,ij->i", left[at : at + PAIRS], right[at : at + PAIRS]) for at in range(0, len(left), PAIRS)]
    return np.concatenate(blocks) if blocks else np.zeros(0, np.int64)


def search(queries: np.ndarray, own: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector ids and products of each query's ``k`` best that reach its ``least``; ties to smaller ids."""
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")
    vectors, ids, least = vectors[order], ids[order], least.astype(np.float64)
    asked, held = rotate(queries, rotation), rotate(vectors, rotation)
    who, found, scores = (np.zeros(0, np.int64) for _ in range(3))
    for at in range(0, len(vectors), STEP):
        query, vector = promising(asked, held.take(slice(at, at + STEP)), least)
        vector = vector + at
        other = own[query] != ids[vector]
        query, vector = query[other], vector[other]
        if not len(query):
            continue
        exact = np.concatenate(
            [products(queries[query[i : i + PAIRS]], vectors[vector[i : i + PAIRS]]) for i in range(0, len(query), PAIRS)]
        )
        who, found, scores = np.append(who, query), np.append(found, ids[vector]), np.append(scores, exact)
        best = np.lexsort((found, -scores, who))
        who, found, scores = who[best], found[best], scores[best]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        last = place == k - 1
        least[who[last]] = np.maximum(least[who[last]], scores[last])
        who, found, scores = who[place < k], found[place < k], scores[place < k]
    return who, found, scores


def integers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of 64-bit integers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def top_products(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` largest inner products for each row that meets ``is_query``.

    ``is_query`` is a SQL condition on vec_id.  Components count as floor(``scale`` * x).  Ties go
    to the smaller id, and a row is never its own answer.  With fewer than ``k`` others, all are
    returned.  NULL ids, and vectors that are NULL, empty, not finite or of another length than
    most take no part; zero vectors do.  Of rows that repeat an id, the one with the smallest
    vector counts.  Components beyond 2^25 after scaling count as that.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, id_col, vector_col, scale).where(F.col("vec_id").isNotNull())
    rows = written(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "integers")
    count, asked = rows.agg(F.count(F.lit(1)), F.count_if(F.expr(is_query))).first()
    if not asked:
        return spark.createDataFrame([], RESULT)
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    drawn = integers(rows.orderBy(F.xxhash64(F.lit(21), "vec_id"), "vec_id").limit(SAMPLE_SIZE).select("vector").toArrow()["vector"]).astype(np.float64)
    longest = rows.orderBy(length.desc(), "vec_id").limit(LEADERS).toArrow()
    known = spark.sparkContext.broadcast((np.linalg.svd(drawn.T @ drawn)[0], integers(longest["vector"]), longest["vec_id"].to_numpy()))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the k-th best product with the longest vectors, which the answer must reach."""
        rotation, leaders, ids = known.value
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                own = part.column("vec_id").to_numpy()
                who, _, scores = search(integers(part.column("vector")), own, np.full(len(own), -np.inf), leaders, ids, rotation, k)
                last = np.arange(len(who)) - np.searchsorted(who, who) == k - 1
                least = np.full(len(own), np.iinfo(np.int64).min)
                least[who[last]] = scores[last]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least)], ["vec_id", "vector", "least"])

    shards, blocks = math.ceil(count / SHARD), math.ceil(asked / QUERY_BLOCK)
    part = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    queries = rows.where(is_query).mapInArrow(bound, "vec_id long, vector array<int>, least long")
    sought = queries.withColumn("block", part(23, blocks)).withColumn("shard", every(shards))
    held = rows.withColumn("shard", part(22, shards)).withColumn("block", every(blocks))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            own, ids = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
            who, found, scores = search(integers(right["vector"]), own, right["least"].to_numpy(), integers(left["vector"]), ids, known.value[0], k)
            columns = [own[who], found, scores]
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["query_id", "vec_id", "score"])

    groups = held.groupBy("shard", "block").cogroup(sought.groupBy("shard", "block"))
    found = groups.applyInArrow(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
