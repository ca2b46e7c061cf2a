import os

import numpy as np
import pytest

from feedlens.llm.top_products import top_products

SCHEMA = "vec_id long, embedding array<float>, leaf string, score int"


def brute_force(ids, vectors, is_query, k=5):
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    out = {}
    for i in np.flatnonzero(is_query):
        score = whole @ whole[i]
        out[int(ids[i])] = [(int(ids[j]), int(score[j])) for j in np.lexsort((ids, -score)) if j != i][:k]
    return out


def collected(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_stored_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.collect()
    exact = brute_force(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]), np.array([r.vec_id % 50 == 0 for r in rows]))
    assert collected(top_products(table, "vec_id % 50 = 0")) == exact


@pytest.mark.parametrize("common", [1, 2])
def test_unequal_lengths_over_several_blocks(spark, common):
    """Half of all vectors are the same in the second case, so ties fill every list."""
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(9_000, 7)) * draw.uniform(0.1, 3, (9_000, 1))).astype(np.float32)
    if common == 2:
        vectors[::2] = vectors[vectors[:, 0].argmax()]
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    assert collected(top_products(table, "vec_id % 3 = 0")) == brute_force(np.arange(9_000), vectors, np.arange(9_000) % 3 == 0)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 1.0]), (7, [-0.001, 0.0]), (8, []), (9, [inf, 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert collected(top_products(table, "vec_id = 0")) == {0: [(1, 65536), (3, 0), (7, -256)]}
    assert top_products(table, "vec_id = 2").count() == 0
    assert top_products(table.limit(0), "true").count() == 0
    huge = spark.createDataFrame([(0, [1e30, 1.0], "x", 1), (1, [-1e30, 1.0], "x", 1)], SCHEMA)
    assert collected(top_products(huge, "vec_id = 0")) == {0: [(1, 65536 - 2**50)]}
