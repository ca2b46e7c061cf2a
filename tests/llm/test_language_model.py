import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm.jobs import text_probabilities
from feedlens.llm.language_model import StoredCounts, packed, score_texts, unpacked

SCHEMA = "doc_id long, text string, key string, score int"


def test_word_counts_match_a_plain_computation(spark):
    rows = [(1, "The cat\tsat"), (2, None), (3, "the  DOG \n"), (4, "cat É dog the"), (5, "é unseen"), (5, "é unseen"), (None, "the x")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    seen = Counter(x for i, t in rows if i is not None and i < 5 for x in tokens(t))
    total, distinct = sum(seen.values()), len(seen)
    found = sorted(score_texts(docs, "doc_id < 5").collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    for row, (_, text) in zip(found, rows, strict=True):
        own = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in seen for x in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((seen[x] + 1) / (total + distinct + 1)) for x in own))


def test_different_texts_exclude_each_other(spark):
    words = ["red", "blue", "green", "sea", "sky"]
    docs = spark.createDataFrame([(i, " ".join(words[i * j % 5] for j in range(1, 4 + i % 3))) for i in range(40)], "doc_id long, text string")
    probes = [(1000, ""), *((1001 + i, w) for i, w in enumerate([*words, "unseen"]))]
    found = {r.doc_id: 10**r.score for r in score_texts(docs.unionAll(spark.createDataFrame(probes, "doc_id long, text string")), "doc_id < 1000").where("doc_id >= 1000").collect()}
    # Different texts exclude each other, so their probabilities can't add up to more than one.
    assert all(0 < p < 1 for p in found.values()) and sum(found.values()) < 1


def test_held_out_texts_are_likelier_than_under_word_frequencies(spark):
    scores = text_probabilities(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held = scores.where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert held.model > held.base


def test_empty_training_and_table(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, "false").collect()}
    assert found[1].score == 0 and found[1].n_known == found[1].train_tokens == 0
    assert score_texts(docs.limit(0), "true").count() == 0


def plain_score(texts, probe, order):
    """Interpolated modified Kneser-Ney over whole words, with dictionaries of n-grams."""

    def grams(words, n):
        padded = [*[None] * (n - 1), *words, None]
        return [tuple(padded[i : i + n]) for i in range(len(words) + 1)]

    counts = {order: Counter(gram for words in texts for gram in grams(words, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter()
        for gram, count in counts[n + 1].items():
            # Nothing comes before a text, so pairs that start one keep their count.
            counts[n][gram[1:]] += count if n == 2 and gram[1] is None else 1

    def cuts(counts):
        n = [max(sum(c == i for c in counts), 1) for i in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(i - (i + 1) * share * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3))]

    cut = {n: cuts(counts[n].values()) for n in counts}

    def likely(gram):
        n = len(gram)
        lower = likely(gram[1:]) if n > 1 else 1 / (len(counts[1]) + 1)
        follows = [c for other, c in counts[n].items() if other[:-1] == gram[:-1]]
        own = counts[n][gram] - cut[n][min(counts[n][gram], 3)]
        return (own + sum(cut[n][min(c, 3)] for c in follows) * lower) / sum(follows) if follows else lower

    return sum(math.log10(likely(gram)) for gram in grams(probe, order))


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_a_plain_kneser_ney_model(spark, order):
    words = ["red", "blue", "green", "sea", "sky", "sun", "rain"]
    texts = [" ".join(words[i * j * j % 7] for j in range(1, 3 + i % 9)) for i in range(60)] + ["", "red sun unseen sky", "unseen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, "doc_id < 50", order=order).collect()}
    for i, text in enumerate(texts):
        assert found[i] == pytest.approx(plain_score([t.split() for t in texts[:50]], text.split(), order), rel=1e-5)


def test_odd_texts_under_triples(spark):
    rows = [(1, "x " * 90_000), (2, None), (None, "x y"), (2, "")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = score_texts(docs, "doc_id = 1", order=3).collect()
    assert [r.n_tokens for r in found] == [90_001, 1, 3, 1] and all(math.isfinite(r.score) and r.score <= 0 for r in found)
    assert [r.score for r in score_texts(docs, "false", order=3).collect()] == [0] * 4
    assert score_texts(docs.limit(0), "true", order=3).count() == 0
    with pytest.raises(ValueError):
        score_texts(docs, "true", order=4)


def test_a_missing_part_of_the_model_is_an_error(tmp_path):
    stored = StoredCounts(f"file://{tmp_path}", 1)
    with pytest.raises(FileNotFoundError):
        stored.look_up("words", np.array([1], np.uint64))


def test_runs_take_no_room_for_small_numbers():
    draw = np.random.default_rng(3)
    for kind, rows in ((np.int64, draw.integers(0, 200, (5000, 2))), (np.uint64, draw.integers(0, 2**63, (7, 1))), (np.uint64, np.zeros((1, 1))), (np.int64, np.full((3, 5), 2**40))):
        rows = rows.astype(kind)
        assert (unpacked(pa.scalar(packed(rows)), kind, rows.shape[1]) == rows).all()
    assert len(packed(draw.integers(0, 200, (5000, 2)))) == 8 + 2 * 5000
    assert unpacked(pa.scalar(b""), np.int64, 5).shape == (0, 5)
