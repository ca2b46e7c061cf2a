import os

import numpy as np

from feedlens.llm.neighbours import best, lower_bounds, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, leaf string, score int"


def brute_force(ids, vectors, is_query, k=20):
    vectors = vectors.astype(np.float64)
    out = {}
    for i in np.flatnonzero(is_query):
        score = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def collected(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(found, exact):
    assert found.keys() == exact.keys()
    assert all(len(found[q]) == len(exact[q]) for q in exact)
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) / max(len(exact[q]), 1) for q in exact])


def test_recall_on_stored_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    rows = table.collect()
    exact = brute_force(np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows]), np.array([r.vec_id % 20 == 0 for r in rows]))
    assert recall(collected(nearest_neighbours(table, "vec_id % 20 = 0")), exact) >= 0.9


def test_one_common_vector_and_unequal_lengths(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(9_000, 8)) * draw.uniform(0.2, 3, (9_000, 1))
    vectors[::2] = vectors[0]
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)], SCHEMA)
    exact = brute_force(np.arange(9_000), vectors, np.arange(9_000) % 90 == 0)
    found = collected(nearest_neighbours(table, "vec_id % 90 = 0"))
    assert recall(found, exact) >= 0.9
    assert found[0] == exact[0]


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 1.0]), (7, [2.0, 0.0]), (8, []), (9, [float("inf"), 0.0])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert collected(nearest_neighbours(table, "vec_id % 2 = 0")) == {0: [(7, 2.0), (1, 1.0)]}
    assert nearest_neighbours(table.limit(0), "true").count() == 0


def test_ties_of_different_vectors_go_to_smaller_ids():
    vectors, ids = np.eye(64), np.arange(64, 0, -1)
    (chosen, scores), = best(np.ones((1, 64)), np.array([3]), vectors, ids, 5)
    assert ids[chosen].tolist() == [1, 2, 4, 5, 6] and scores.tolist() == [1.0] * 5


def test_bounds_never_exceed_the_last_result():
    draw = np.random.default_rng(1)
    vectors, ids, leaves = draw.normal(size=(300, 6)), np.arange(300), np.arange(300) % 10
    bounds = lower_bounds(vectors[:50], ids[:50], [[1, 4, 7]] * 50, vectors, ids, leaves, 20)
    opened = np.isin(leaves, [1, 4, 7])
    for bound, (_, scores) in zip(bounds, best(vectors[:50], ids[:50], vectors[opened], ids[opened], 20), strict=True):
        assert scores[-1] - 1e-6 < bound <= scores[-1]
    assert lower_bounds(vectors[:2], ids[:2], [[1]] * 2, vectors[:20], ids[:20], leaves[:20], 20).tolist() == [-np.inf] * 2
