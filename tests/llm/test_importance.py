import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

from feedlens.llm.importance import importance_draw, text_buckets, word_splitter

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target, percent=25):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([text for _, text in docs], target))
    s_total, t_total = (sum(counts.values()) + 10_000 for counts in (s, t))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_total / ((s[b] + 1) * t_total)))
    rows = {}
    for doc, text in docs:
        n, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        rows[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n]
    long_enough = sorted((d for d in rows if rows[d][3] >= 20), key=lambda d: (-rows[d][2], d))
    ranks = {d: i for i, d in enumerate(long_enough[: percent * len(long_enough) // 100], 1)}
    return {(d, *rows[d][:3], ranks.get(d)) for d in rows}


def test_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, target = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert {tuple(r) for r in importance_draw(docs, target).collect()} == expected


def test_words_beyond_ascii_and_odd_separators():
    for text in ["", " ", "Ünï cödé, ÄB-c\x00d  e\x85f 字符 1a", "a" * 70_000, "é", "A B \U0001f600!"]:
        count, found = text_buckets(text.encode(), word_splitter())
        assert (count, found.tolist()) == features(text)


def test_odd_rows(spark):
    long = "Common words fill this text " * 10
    docs = [(1, long), (2, long), (3, None), (4, ""), (5, long + "x " * 200_000), (None, long), (None, None)]
    frame = spark.createDataFrame([(*d, "a", 1, 2) for d in docs], "doc_id long, text string, buckets string, n_words int, place int")
    target = spark.createDataFrame([("common words",), (None,)], "text string")
    rows = importance_draw(frame, target, percent=50).collect()
    assert len(rows) == 7 and sorted(r.rank for r in rows if r.rank) == [1, 2]
    assert {r.doc_id: (r.n_features, r.weight) for r in rows if r.doc_id in (3, 4)} == {3: (0, 0), 4: (0, 0)}
    assert importance_draw(frame.limit(0), target).count() == 0
    assert importance_draw(frame, target.limit(0)).count() == 7
