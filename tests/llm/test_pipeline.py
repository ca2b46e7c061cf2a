import os

from corpus_pipeline import STAGES, run
from feedlens.llm.common import read_table, written


def test_stages_drop_or_repeat_whole_documents(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, data, "documents")
    original = {r.doc_id: r for r in docs.collect()}
    sizes = [len(original)]
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data), "test-stage")
        rows = docs.collect()
        assert all(original[r.doc_id] == r for r in rows)
        sizes.append(len(rows))
    assert sizes[0] > sizes[1] > sizes[3] > 0 and sizes[1] >= sizes[2] >= sizes[3]
    tokens = run(spark, data).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in rows)
    assert all(r.n_chars == len(original[r.doc_id].text) and len(r.ids) == 4 * r.n_tokens for r in tokens)


def test_stages_take_odd_rows(spark):
    """Made-up documents without ids or texts, repeated rows, and columns named like those the stages add."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good = read_table(spark, data, "documents").join(read_table(spark, data, "labels").where("quality = 1"), "doc_id").first().text
    rows = [(None, good, "a"), (None, None, "a"), (900_001, good, "a"), (900_001, good, "a"), (900_002, "", None), (900_003, good + " once more", "b")]
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "doc_id long, text string, source string, ids string, bad_id int, score int")
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), data).count() == 0, name
        kept = stage(spark, docs, data)
        assert kept.count() > 0, name
        assert name == STAGES[-1][0] or kept.columns == docs.columns
    tokens = {r.doc_id: r for r in STAGES[-1][1](spark, docs, data).collect()}
    assert len(tokens) == 4 and tokens[900_002].n_tokens == 0 and tokens[900_001].n_chars == len(good)
