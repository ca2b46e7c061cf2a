import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm.common import text_blocks
from feedlens.llm.jobs import quality_scores
from feedlens.llm.quality import RUNS, fit_model, kind_counts, score_quality


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = quality_scores(spark, data)
    judged = scores.where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert min(right.values()) > 0.97
    assert scores.count() == spark.read.parquet(f"{data}/documents.parquet").count()


def test_votes_match_a_plain_computation():
    draw = np.random.default_rng(2)
    counts = draw.integers(0, 5, (40, kind_counts(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1])).astype(np.float32)
    labels = draw.integers(0, 2, 40).astype(float)
    model = fit_model(counts, labels)
    vectors = model.embed(counts)
    for row, score in enumerate(model.score(counts)):
        cosine = [float(vectors[row] @ v) for v in model.vectors]
        nearest = sorted(range(40), key=lambda i: -cosine[i])[:15]
        votes = [max(cosine[i], 0) ** 8 for i in nearest]
        assert score == pytest.approx(sum(v * labels[i] for v, i in zip(votes, nearest)) / sum(votes), abs=1e-4)


def test_repeated_words_are_counted_within_a_text():
    import pyarrow as pa

    texts = ["one Two two two", "two two", "x", "", "a  a\tb"]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    counts = np.concatenate([kind_counts(data, ends) for _, data, ends in text_blocks([batch])])
    assert counts[:, RUNS].tolist() == [6, 3, 0, 0, 1]
    assert counts[:, RUNS + 1 :].sum(axis=1).tolist() == [12, 6, 1, 0, 3]


def test_odd_rows(spark):
    rows = [(1, None, 3), (1, "", 3), (None, "plain words here", 3), (3, "x" * 300_000, 3), (4, "A!! B!! C!!", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (None, 1), (1, None), (99, 1)], "doc_id long, quality int")
    scores = score_quality(docs, labels).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_gibberish_of_ordinary_letters_is_told_from_prose(spark):
    """Made-up junk keeps the letters and word lengths of good texts, but no word of theirs."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    good = spark.read.parquet(f"{data}/documents.parquet").join(spark.read.parquet(f"{data}/labels.parquet").where("quality = 1"), "doc_id")
    texts = [r.text for r in good.where("length(text) > 300 AND lang = 'en'").orderBy("doc_id").limit(600).collect()]
    draw = np.random.default_rng(6)
    letters = list("eeeeeeeeeeeetttttttttaaaaaaaaooooooooiiiiiiinnnnnnnsssssshhhhhhrrrrrrddddlllcccuuummmwwffggyyppbbvk")
    junk = [re.sub("[a-z]+", lambda word: "".join(draw.choice(letters, len(word[0]))), text) for text in texts]
    rows = [(i, text) for i, text in enumerate(texts + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(texts))) for i, _ in rows if i % 2], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    right = [(scores[i] >= 0.7) == (i < len(texts)) for i, _ in rows if i % 2 == 0]
    assert np.mean(right) > 0.97
