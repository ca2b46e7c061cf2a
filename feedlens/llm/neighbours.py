"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a bounded sample and indexes every vector.  A query visits leaves best
bin first: a priority queue always opens the node whose centre is nearest.  How many leaves
it visits is calibrated: the exact neighbours of a few queries show how far to widen the
search for the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import written

#: Vectors to fit the tree on, children of a node, and fitted vectors under which a node isn't split.
SAMPLE_SIZE = 20_000
BRANCHES = 12
SPLIT_ABOVE = 150
#: Queries to calibrate with, and the share of their exact neighbours that the search must reach.
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.97
#: Vectors and queries of a leaf that a task compares; larger leaves are split.
CHUNK = 4_000


@dataclass
class Tree:
    """Centres and children of each node; a leaf has no children.  Node 0 is the root."""

    centres: np.ndarray
    children: list[np.ndarray]
    longest: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that makes all equally long, so the nearest has the largest inner product."""
        vectors = vectors / self.longest
        return np.column_stack([vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))])

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that holds each vector."""
        lifted, nodes = self.lift(vectors), np.zeros(len(vectors), np.int64)
        waiting = [0]
        while waiting:
            node = waiting.pop()
            rows = np.flatnonzero(nodes == node)
            if len(self.children[node]) and len(rows):
                nodes[rows] = self.children[node][np.argmax(lifted[rows] @ self.centres[self.children[node]].T, axis=1)]
                waiting.extend(self.children[node].tolist())
        return nodes

    def visits(self, query: np.ndarray, count: int, held: dict[int, int], enough: int = 0) -> list[int]:
        """The first ``count`` leaves of a best-bin-first traversal, or more until they have ``held`` enough vectors."""
        nearness = self.centres @ np.append(query / (np.linalg.norm(query) or 1), 0)
        queue, found, total = [(0.0, 0)], [], 0
        while queue and (len(found) < count or total < enough):
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                found.append(node)
                total += held.get(node, 0)
            for child in self.children[node].tolist():
                heapq.heappush(queue, (-nearness[child], child))
        return found


def cluster(vectors: np.ndarray, count: int, draw: np.random.Generator) -> np.ndarray:
    """The cluster of each unit vector after a few rounds of k-means."""
    centres = vectors[draw.choice(len(vectors), count, replace=False)]
    for _ in range(12):
        owner = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return owner


def fit_tree(sample: np.ndarray, longest: float) -> Tree:
    """A tree whose nodes split their vectors into clusters until few are left; equal vectors stay together."""
    tree = Tree(np.zeros((1, 0)), [np.zeros(0, np.int64)], longest or 1.0)
    lifted, draw = np.unique(tree.lift(sample), axis=0), np.random.default_rng(7)
    centres, waiting = [lifted.mean(axis=0) if len(lifted) else np.zeros(sample.shape[1] + 1)], [(0, lifted)]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= SPLIT_ABOVE:
            continue
        owner = cluster(rows, BRANCHES, draw)
        groups = [rows[owner == k] for k in range(BRANCHES) if (owner == k).any()]
        if len(groups) < 2:
            continue
        tree.children[node] = np.arange(len(centres), len(centres) + len(groups))
        for group in groups:
            centre = group.mean(axis=0)
            waiting.append((len(centres), group))
            centres.append(centre / (np.linalg.norm(centre) or 1))
            tree.children.append(np.zeros(0, np.int64))
    tree.centres = np.stack(centres)
    return tree


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the rows of its ``k`` nearest ``vectors`` and their inner products; ties to smaller ids.

    Of equal vectors only the k + 1 smallest ids can be among anyone's nearest, so the others
    are left out first.  That bounds the ties, and equal vectors get equal products.
    """
    order = np.lexsort((ids, *vectors.T))
    changed = np.append(True, (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1))
    start = np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))
    rows = order[np.arange(len(order)) - start <= k]
    last = min(len(rows), k) - 1
    # Twice what rounding can change in a product of unit length.
    margin = 4 * vectors.shape[1] * np.finfo(np.float64).eps * np.sqrt((vectors[rows] ** 2).sum(axis=1).max())
    for at in range(0, len(queries), 500):
        products = queries[at : at + 500] @ vectors[rows].T
        products[query_ids[at : at + 500, None] == ids[rows]] = -np.inf
        least = -np.partition(-products, last, axis=1)[:, last]
        for query, own, product, bound in zip(queries[at : at + 500], query_ids[at : at + 500], products, least, strict=True):
            chosen = rows[product >= bound - margin * np.linalg.norm(query)]
            chosen = chosen[ids[chosen] != own]
            exact = (vectors[chosen] * query).sum(axis=1)
            first = np.lexsort((ids[chosen], -exact))[:k]
            yield chosen[first], exact[first]


def lower_bounds(queries: np.ndarray, own: np.ndarray, opened: list[list[int]], vectors: np.ndarray, ids: np.ndarray, leaves: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th largest inner product of each query with those ``vectors`` whose leaves it opened.

    The search finds these vectors, so the last of its ``k`` results is at least as near.
    """
    bounds = np.full(len(queries), -np.inf)
    if len(ids) < k:
        return bounds
    # Less what rounding can change.
    margin = 1e-9 * np.sqrt((vectors**2).sum(axis=1).max())
    for at in range(0, len(queries), 200):
        products = queries[at : at + 200] @ vectors.T
        for row, (product, nodes) in enumerate(zip(products, opened[at : at + 200]), at):
            is_open = np.zeros(max(leaves.max(), *nodes) + 1, bool)
            is_open[nodes] = True
            product[~is_open[leaves] | (ids == own[row])] = -np.inf
            bounds[row] = -np.partition(-product, k - 1)[k - 1] - margin * np.linalg.norm(queries[row])
    return bounds


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can take part: finite, not zero, and of the most common length."""
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(vector, x -> x <> 0)"
    rows = rows.where(finite)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").select("n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` nearest found for each row that meets ``is_query``.

    ``is_query`` is a SQL condition on vec_id.  Nearness is the largest inner product; ties go
    to the smaller id.  A row is never its own neighbour, nor are rows that repeat its id.
    NULL ids, and vectors that are NULL, zero, not finite, or of another length than most,
    take no part.  With fewer than ``k`` others, all are returned.
    """
    rows = written(usable_vectors(vectors, id_col, vector_col), "vectors")
    result = "query_id long, vec_id long, score double"
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(norm)).first()[0]
    if longest is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = F.xxhash64(F.lit(11), "vec_id")
    sample = rows.orderBy(drawn, "vec_id").limit(SAMPLE_SIZE).toArrow()
    drawn_vectors = matrix(sample["vector"].combine_chunks())
    tree = rows.sparkSession.sparkContext.broadcast(fit_tree(drawn_vectors, longest))
    ids, first = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    known = rows.sparkSession.sparkContext.broadcast((drawn_vectors[first], ids, tree.value.leaves_of(drawn_vectors[first])))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(tree.value.leaves_of(matrix(batch.column("vector"))), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["vec_id", "vector", "leaf"])

    indexed = written(rows.mapInArrow(assign, "vec_id long, vector array<double>, leaf long"), "leaves")
    queries = indexed.where(is_query)
    few = queries.orderBy(F.xxhash64(F.lit(12), "vec_id"), "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "vector").toArrow()
    visits = calibrated_visits(indexed, few, tree, k) if few.num_rows else 1
    # One row for each leaf of the tree, which a bounded sample was fitted on.
    held = dict(indexed.groupBy("leaf").agg(F.count_distinct("vec_id")).collect())

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                asking = matrix(batch.column("vector"))
                opened = [tree.value.visits(q, visits, held, k + 1) for q in asking]
                least = lower_bounds(asking, batch.column("vec_id").to_numpy(), opened, *known.value, k)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least), pa.array(opened, pa.list_(pa.int64()))], ["vec_id", "vector", "least", "opened"])

    routed = queries.select("vec_id", "vector").mapInArrow(route, "vec_id long, vector array<double>, least double, opened array<long>")
    asked = written(routed.select("vec_id", "vector", "least", F.explode("opened").alias("leaf")), "queries")
    chunks = lambda table, name: table.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias(name))
    # One row for each leaf: the tree, fitted on a bounded sample, bounds what is broadcast.
    sizes = F.broadcast(written(chunks(indexed, "held").join(chunks(asked, "sought"), "leaf"), "sizes"))
    part = lambda seed, count: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stored = indexed.join(sizes, "leaf").withColumn("a", part(1, "held")).withColumn("b", every("sought"))
    sought = asked.join(sizes, "leaf").withColumn("b", part(2, "sought")).withColumn("a", every("held"))
    columns = ["leaf", "a", "b", "vec_id", "vector"]

    def compare(_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        ids, own = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        found = list(best(matrix(right["vector"].combine_chunks()), own, matrix(left["vector"].combine_chunks()), ids, k))
        chosen, scores = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])
        asking = np.repeat(np.arange(len(own)), [len(x) for x, _ in found])
        # What can't be among a query's k nearest stays here.
        near = scores >= right["least"].to_numpy()[asking]
        return pa.table([own[asking[near]], ids[chosen[near]], scores[near]], names)

    keys = ["leaf", "a", "b"]
    found = stored.select(*columns).groupBy(*keys).cogroup(sought.select(*columns, "least").groupBy(*keys)).applyInArrow(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def calibrated_visits(indexed: DataFrame, few: pa.Table, tree, k: int) -> int:
    """The least number of leaves to visit that reaches the wanted recall on the queries ``few``.

    Their exact neighbours come from comparing them with every vector, in blocks.
    """
    ids, vectors = few["vec_id"].to_numpy(), matrix(few["vector"].combine_chunks())

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                others, leaves = batch.column("vec_id").to_numpy(), batch.column("leaf").to_numpy()
                for own, (chosen, scores) in zip(ids, best(vectors, ids, matrix(batch.column("vector")), others, k), strict=True):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(chosen), own)), pa.array(others[chosen]), pa.array(leaves[chosen]), pa.array(scores)], ["query_id", "vec_id", "leaf", "score"]
                    )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = indexed.mapInArrow(exact, "query_id long, vec_id long, leaf long, score double")
    rows = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "leaf").collect()
    turn = {own: {leaf: n for n, leaf in enumerate(tree.value.visits(q, len(tree.value.children), {}), 1)} for own, q in zip(ids, vectors, strict=True)}
    needed = sorted(turn[row.query_id][row.leaf] for row in rows)
    return needed[int(np.ceil(WANTED_RECALL * len(needed))) - 1] if needed else 1
