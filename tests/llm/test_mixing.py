import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm.mixing import mix_sources, poisson_steps

SCHEMA = "doc_id long, text string, source string, copy string, steps int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * 20, "big" if i % 3 else f"small{i % 4}", "x", i) for i in range(12_000)]
    return spark.createDataFrame(rows, SCHEMA)


def test_steps_are_poisson_probabilities(spark):
    for rate in (0.25, 3.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate))).first()[0]
        terms = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(len(steps))]
        assert steps == pytest.approx([math.fsum(terms[: k + 1]) for k in range(len(steps))], abs=1e-9)
        assert steps[-1] == pytest.approx(1, abs=1e-9)


def test_shares_meet_the_weights(docs):
    mixed = mix_sources(docs, weights={"big": 1, "small0": 3}, size=2.0)
    assert mixed.schema == docs.schema
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(shares) == {"big", "small0"}
    total = sum(shares.values())
    assert total == pytest.approx(24_000, rel=0.03)
    assert shares["small0"] / total == pytest.approx(0.75, abs=0.02)


def test_counts_follow_the_rate_and_repeat_exactly(docs):
    first = mix_sources(docs, smoothing=1.0, size=1.5).groupBy("doc_id").count().collect()
    again = mix_sources(docs.repartition(13), smoothing=1.0, size=1.5).groupBy("doc_id").count().collect()
    assert sorted(first) == sorted(again)
    drawn = Counter(r["count"] for r in first)
    for k in (1, 2, 3):
        assert drawn[k] / 12_000 == pytest.approx(math.exp(-1.5) * 1.5**k / math.factorial(k), abs=0.02)


def test_order_is_shuffled(docs):
    ids = [r.doc_id for r in mix_sources(docs).select("doc_id").collect()]
    rises = sum(a < b for a, b in zip(ids, ids[1:]))
    assert rises / len(ids) == pytest.approx(0.5, abs=0.05)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (None, "a b", "s", "", 1), (2, "", "empty", "", 1), (3, "c" * 300_000, "s", "", 1)]
    odd = spark.createDataFrame(rows + rows, SCHEMA)
    mixed = mix_sources(odd, size=30.0)
    assert {r.source for r in mixed.collect()} == {"s"}
    assert mix_sources(odd.limit(0)).count() == 0
    assert mix_sources(odd, weights={}).count() == 0


def test_documents_without_ids_draw_on_their_own(spark):
    docs = spark.createDataFrame([(None, f"text {i:04}", "a") for i in range(2_000)], "doc_id long, text string, source string")
    texts = Counter(r.text for r in mix_sources(docs, size=0.5).collect())
    assert sum(texts.values()) == pytest.approx(1_000, abs=150)
    assert len(texts) == pytest.approx(2_000 * (1 - math.exp(-0.5)), abs=120)
