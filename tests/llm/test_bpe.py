import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm.bpe import decode, encode, encode_texts, read_vocabulary
from feedlens.llm.jobs import tokenizer_path

ODD = [
    "", " ", "aaaaaaaaaaaaa", "  two  spaces \n\n\t x", "it's we'LL they've", "été ß 中文 😀👍🏽", "1234 5,678.90", "\x1c\x1d\x85᠎​﻿\x00",
    "a<|endoftext|>b <|endoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext", "the the the " * 500, "ababababab" * 300, "z" * 20_000,
]  # made-up odd texts


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_equal_the_library(vocabulary, library):
    expected = [library.encode(text, add_special_tokens=False).ids for text in ODD]
    assert [ids.tolist() for ids in encode_texts(vocabulary, ODD)] == expected


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=8))
def test_ids_equal_the_library_on_any_text(vocabulary, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encode_texts(vocabulary, texts)] == expected


def test_documents_survive_the_round_trip(spark, vocabulary, library):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    rows = decode(encode(docs, vocabulary), vocabulary).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == row.text == library.decode(ids, skip_special_tokens=False)


def test_odd_rows(spark, vocabulary):
    rows = [(1, None, "x"), (1, None, "x"), (None, "no id", "x"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode(encode(docs, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in found) == [(0, "no id"), (1, ""), (1, ""), (2, "")]
    assert sorted(encode(docs, vocabulary, decoded=True).collect(), key=repr) == sorted(found, key=repr)
    assert encode(docs.limit(0), vocabulary).count() == 0
