import zlib

import numpy as np
from tokenizers import Tokenizer

from feedlens.llm import token_store
from feedlens.llm.common import scratch_path
from feedlens.llm.jobs import tokenizer_path
from feedlens.llm.token_store import WordTokens, checksums, read_tokens, write_tokens

ODD = ["", " ", "a  b   c", "a \n\n b\n c \t d ", " x", "x ", "it's we'll", "é 中文 😀　z", "a <|endoftext|> b<|endoftext|>c", "long " * 30_000]  # made-up odd texts


def test_words_give_the_ids_of_the_whole_text():
    library = Tokenizer.from_file(tokenizer_path())
    words = WordTokens(library)
    words.tokenize(ODD[2:5])
    assert [x.tolist() for x in words.tokenize(ODD)] == [library.encode(x, add_special_tokens=False).ids for x in ODD]


def test_new_words_reach_the_tokenizer_joined():
    library = Tokenizer.from_file(tokenizer_path())
    given = []

    class Counting:
        get_vocab = library.get_vocab

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    # Made-up words, with odd texts between them.
    texts = [" ".join(f"w{n}x{i}é," for i in range(400)) for n in range(5)] + ODD
    assert [x.tolist() for x in WordTokens(Counting()).tokenize(texts)] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    assert len(given) < 40


def test_common_words_are_kept_when_memory_is_full(monkeypatch):
    library = Tokenizer.from_file(tokenizer_path())
    words = WordTokens(library)
    monkeypatch.setattr(token_store, "WORDS_KEPT", 20)
    for turn in range(6):
        texts = ["common words stay common words", *(f"rare{turn}x{i} w{i % 3}" for i in range(15))]
        assert [x.tolist() for x in words.tokenize(texts)] == [library.encode(x, add_special_tokens=False).ids for x in texts]
    words.forget_rare()
    assert " words" in words.numbers and " w1" in words.numbers and len(words.numbers) <= 10


def test_files_hold_all_documents_in_order(spark):
    library, content = Tokenizer.from_file(tokenizer_path()), open(tokenizer_path(), encoding="utf-8").read()
    rows = [(i * 7 % 500, ODD[i % len(ODD)] if i % 3 else None, "clash") for i in range(500)]
    path = scratch_path(spark, "test-tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(6), path, content, end_id=2)
    found = {r.doc_id: r for r in checksums(read_tokens(spark, path)).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    content = open(tokenizer_path(), encoding="utf-8").read()
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b")], "doc_id long, text string")
    path, empty = scratch_path(spark, "test-tokens"), scratch_path(spark, "test-tokens")
    write_tokens(docs, path, content, end_id=2)
    assert sorted((r.doc_id or 0, r.start) for r in read_tokens(spark, path).collect()) == [(0, 0), (3, 2), (3, 4)]
    write_tokens(docs.limit(0), empty, content, end_id=2)
    assert checksums(read_tokens(spark, empty)).count() == 0
