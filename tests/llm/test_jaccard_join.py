import random
import re

import numpy as np
import pytest

from feedlens.llm import jaccard_join
from feedlens.llm.common import written
from feedlens.llm.jaccard_join import drop_near_duplicates, near_duplicates, parity_sketch, possible_partners

SCHEMA = "doc_id long, text string, class string, dropped int"


def shingles(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                a, b = sorted((top(x), top(y)))
                group[b] = a
    return sorted((i, len(sets[i]), top(i)) for i in ids)


def edited(draw, text, edits):
    w = text.split()
    for _ in range(edits):
        w[draw.randrange(len(w))] = f"new{draw.randrange(10**6)}"
    return " ".join(w)


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: families of edited copies near the threshold, chains, and one passage that many share.
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{draw.randrange(3_000)}" for _ in range(n))
    passage, texts = text(40), []
    for _ in range(25):
        base = text(draw.randrange(20, 200))
        for copy in range(12):
            texts.append(edited(draw, base, draw.randrange(0, 1 + len(base.split()) // 40)))
            base = texts[-1] if copy % 3 == 0 else base
    texts += [text(30) + " " + passage + " " + text(30) for _ in range(60)]
    texts += ["", None, " \t\n", "one", "ONE", "a b c d", "A b\tc d", "a b c d e", "É x y z q", "é x y z q", "x " * 90_000]
    draw.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk", [1_000, 7])
def test_components_match_brute_force(spark, rows, chunk, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA).repartition(4)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(rows)


def test_one_document_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(*r, "clash", 0) for r in rows], SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in brute_force(rows)})


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, None), (2, "")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in near_duplicates(docs).collect()))
    assert found == [(0, 0, 0), (0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 0, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketches_never_lose_a_link():
    draw = np.random.default_rng(3)
    for size in (1, 5, 31, 32, 33, 64, 500, 513):
        for _ in range(30):
            base = draw.integers(0, 2**63, size, dtype=np.uint64)
            kept = base[: max(1, int(np.ceil(0.8 * size)))]
            pair = [np.unique(base), np.unique(kept)]
            if 100 * len(pair[1]) >= 80 * len(pair[0]):
                sizes = np.array([len(x) for x in pair])
                assert len(possible_partners(sizes, [parity_sketch(x) for x in pair])) == 2


@pytest.mark.parametrize("chunk", [1_000, 3])
def test_texts_without_ids_link_others(spark, chunk, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CHUNK", chunk)
    # Made-up texts: the one without an id is the only link between the two others, in each of several families.
    rows, expected = [], []
    for family in range(12):
        words = [f"f{family}w{n}" for n in range(60)]
        first, last = ["x", *words[1:]], [*words[:-1], "y"]
        first[1:5], last[-5:-1] = "abcd", "efgh"
        rows += [(2 * family + 1, " ".join(first)), (None, " ".join(words)), (2 * family + 2, " ".join(last))]
        expected += [(2 * family + 1, 2 * family + 1), (None, 2 * family + 1), (2 * family + 2, 2 * family + 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == list(range(1, 24, 2))


def test_one_text_without_id_stays_when_its_group_has_none(spark):
    words = [f"w{n}" for n in range(60)]
    docs = spark.createDataFrame([(None, " ".join(words)), (None, " ".join(words[1:])), (None, "alone"), (None, None)], "doc_id long, text string")
    kept = [r.text for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and "alone" in kept and None in kept


def test_details_reach_common_and_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_KEYS", 3)
    keys = [1] * 20 + [2] * 12 + [3, 4, 5, 5]
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, place int")
    details = spark.createDataFrame([(k, keys.count(k), f"name {k}") for k in set(keys)], "key long, n long, name string")
    found = jaccard_join.with_details(rows, details, "key", "n").orderBy("place").collect()
    assert [(r.key, r.name) for r in found] == [(k, f"name {k}") for k in keys]


def test_candidate_pairs_move_each_shingle_once(spark, monkeypatch):
    plans = {}

    def spy(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(jaccard_join, "written", spy)
    rows = [(1, "a b c d e f g h i j k l"), (2, "a b c d e f g h i j k l m"), (3, "n o p q r s")]
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == [(1, 1), (2, 1), (3, 3)]
    assert plans["members"].count("MapInArrow") == 1


def test_texts_of_very_different_size_never_meet(spark, monkeypatch):
    met = []

    def spy(df, name):
        out = written(df, name)
        met.extend(out.collect() if name == "members" else [])
        return out

    monkeypatch.setattr(jaccard_join, "written", spy)
    # Each short text is one of the long text's shingles.
    words = "a b c d e f g h i j".split()
    rows = [(0, " ".join(words)), *((i + 1, " ".join(words[i : i + 5])) for i in range(6))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(i, i) for i in range(7)]
    assert met == []


def test_texts_are_not_shuffled_to_find_those_with_partners(spark, monkeypatch):
    plans = {}

    def spy(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, name)

    monkeypatch.setattr(jaccard_join, "written", spy)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates(spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "d")], "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3)]
    assert "SortMergeJoin" not in plans["sets"]


def test_split_by_keys_loses_no_row(spark):
    rows = spark.range(5_000).selectExpr("if(id % 100 = 0, NULL, id) AS word", "id AS place")
    possible, others = jaccard_join.split_by_keys(rows, rows["word"], spark.range(0, 5_000, 7))
    assert possible.columns == others.columns == rows.columns
    assert sorted(r.place for r in possible.unionAll(others).collect()) == list(range(5_000))
    assert others.where("word % 7 = 0").isEmpty() and others.count() > 4_000
