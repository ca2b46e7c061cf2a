import hashlib
from collections import defaultdict

import pytest

from feedlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id long, text_sha256 string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[lower(text)]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256(lower(text).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    common = [(i, "The same Notice" if i % 2 else "the SAME notice") for i in range(300)]
    odd = [(1000, None), (1001, ""), (1002, "É"), (1003, "é"), (1004, "x" * 200_000), (1005, "X" * 200_000)]
    repeated = [(1006, "twice"), (1006, "twice"), (None, "no id"), (None, "twice")]
    return common + odd + repeated + [(2000 + i, f"text {i // 3}") for i in range(300)]


def test_matches_brute_force(spark, rows):
    docs = spark.createDataFrame([(a, b, 7, "clash") for a, b in rows], SCHEMA).repartition(5)
    found = exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, found), key=repr) == brute_force(rows)


def test_dropping_keeps_one_row_and_all_columns(spark, rows):
    docs = spark.createDataFrame([(a, b, 7, "clash") for a, b in rows], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.schema == docs.schema
    texts = [lower(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({lower(t) for _, t in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    assert drop_exact_duplicates(docs).count() == 0
