import math
import os

from feedlens.llm.vector_codes import compress, with_group_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry, one at a time."""
    rows = sorted((i, [math.floor(256 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (distance(part, book[e]), e))
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(cut(v, p), books[p]) for _, v in rows]
            for e in range(len(books[p])):
                members = [cut(v, p) for (_, v), c in zip(rows, chosen) if c == e]
                if members:
                    books[p][e] = [sum(x) // len(members) for x in zip(*members)]
    codes = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in rows}
    errors = {i: sum(distance(cut(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v in rows}
    return codes, errors, books


def test_stored_vectors(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    codes, errors, books = plain([(r.vec_id, r.embedding) for r in table.collect()], 16, 64, 2)
    found = compress(table)
    assert found.codebooks.tolist() == books
    assert {r.vec_id: (list(r.code), r.error) for r in found.codes.collect()} == {i: (codes[i], errors[i]) for i in codes}


def test_group_errors(spark):
    table = spark.createDataFrame([(i, [float(i % 5), i / 7], i % 2 or None, "x", 0) for i in range(40)], SCHEMA)
    codes = compress(table, parts=2, entries=4, keep=("label",)).codes
    rows = with_group_errors(codes, "label").collect()
    assert len(rows) == 40
    for row in rows:
        assert row.group_error == sum(r.error for r in rows if r.label == row.label)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(3, [1.0, 2.0, 3.0]), (3, [1.0, 2.0, 3.0]), (None, [0.0, 0.0, 0.0]), (4, None), (5, [nan, 0.0, 0.0]), (6, [inf, 0.0, 0.0]), (7, [None, 0.0, 0.0]), (8, [1.0]), (9, [])]
    table = spark.createDataFrame([(i, v, 1, "x", 0) for i, v in vectors], SCHEMA)
    found = compress(table, parts=2, entries=2)
    assert sorted((r.vec_id or 0, list(r.code)) for r in found.codes.collect()) == [(0, [0, 0]), (3, [1, 1]), (3, [1, 1])]
    # Three components fill two parts of two; the NULL id comes after the two entries.
    assert found.codebooks.shape == (2, 2, 2) and found.codebooks[0, 1].tolist() == [256, 512]
    empty = compress(table.limit(0), keep=("label",))
    assert with_group_errors(empty.codes, "label").count() == 0
