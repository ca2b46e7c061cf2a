"""Token ids of a corpus in ORC files, in document order.

ORC packs the ids with run-length encoding, splits files into stripes that tasks read in
parallel, and keeps row indexes and Bloom filters on the document id, so that a lookup of
a few documents skips almost every stripe.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.common import text_blocks

ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "1000", "compression": "zstd"}
#: Texts whose distinct words a task tokenizes together, words joined to one text for the tokenizer, and such texts given to it at a time.
BLOCK_BYTES = 12_000_000
WORDS_JOINED = 500
TEXTS_AT_ONCE = 100
#: Distinct words a worker remembers before it forgets the rare ones.
WORDS_KEPT = 700_000


class WordTokens:
    """The ids of every distinct word met so far; the tokenizer sees each once, many joined to one text.

    Byte-level vocabularies always start a new piece at a space between two words, so words
    cut there, each with its space, give the ids of the whole text.  A text with a space
    before other white space goes to the tokenizer as one word.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self.numbers: dict[str, int] = defaultdict(itertools.count().__next__)
        self.tokens, self.starts, self.lengths, self.uses = (np.zeros(0, np.int32) for _ in range(4))

    def ids_of(self, words: np.ndarray) -> np.ndarray:
        """The ids of a sequence of numbered words."""
        sizes = self.lengths[words]
        ends = np.cumsum(sizes, dtype=np.int32)
        return self.tokens[np.repeat(self.starts[words] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)]

    def forget_rare(self) -> None:
        """Keep only words met more than once, and at most half of what fits."""
        kept = np.argsort(-self.uses, kind="stable")[: WORDS_KEPT // 2]
        kept = kept[self.uses[kept] > 1]
        names = list(self.numbers)
        self.numbers = defaultdict(itertools.count(len(kept)).__next__, {names[word]: i for i, word in enumerate(kept.tolist())})
        self.tokens, self.lengths, self.uses = self.ids_of(kept), self.lengths[kept], self.uses[kept]
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokenizer's ids of each text."""
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self) -> None:
        """Tokenize the words numbered since the last call."""
        groups: list[list[str]] = []
        room = 0
        for word in itertools.islice(self.numbers, len(self.lengths), None):
            space = word.rfind(" ")
            # Only a word whose one space leads it can follow others.
            if space != 0 or not room:
                groups.append([])
                room = WORDS_JOINED if space <= 0 else 1
            groups[-1].append(word)
            room -= 1
        tokens, lengths = [self.tokens], [self.lengths]
        for at in range(0, len(groups), TEXTS_AT_ONCE):
            joined = groups[at : at + TEXTS_AT_ONCE]
            for group, ids in zip(joined, self.encode(["".join(group) for group in joined]), strict=True):
                starts = np.flatnonzero(self.opens[ids]) if len(group) > 1 else np.zeros(1, np.int64)
                if len(group) > 1 and not group[0].startswith(" "):
                    starts = np.append(0, starts)
                if len(starts) == len(group):
                    tokens.append(ids)
                    lengths.append(np.diff(np.append(starts, len(ids))).astype(np.int32))
                else:
                    # The vocabulary marks the starts of these words in another way.
                    each = self.encode(group)
                    tokens += each
                    lengths.append(np.array([len(x) for x in each], np.int32))
        self.tokens, self.lengths = np.concatenate(tokens), np.concatenate(lengths)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.uses = np.append(self.uses, np.zeros(len(self.lengths) - len(self.uses), np.int32))

    def tokenize(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > WORDS_KEPT:
            self.forget_rare()
        unsplittable = re.compile(r" \s").search
        listed = []
        for text in texts:
            first, *rest = [text] if unsplittable(text) else text.split(" ")
            listed.append(np.fromiter(map(self.numbers.__getitem__, itertools.chain([first], map(" ".__add__, rest))), np.int32))
        self.learn()
        if listed:
            self.uses += np.bincount(np.concatenate(listed), minlength=len(self.uses)).astype(np.int32)
        return [self.ids_of(words) for words in listed]


@functools.lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The words of this worker process; later tasks of a job find them again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordTokens(tokenizer)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, append ``end_id`` and write the ids to new ORC files at ``path`` by ascending id.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file.  NULL texts count as empty
    and hold just the end id; rows with a NULL id come first; repeated rows are all written.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(vocabulary)
        part, before = TaskContext.get().partitionId(), 0
        for block, _, _ in text_blocks(batches, rows=100_000, size=BLOCK_BYTES):
            ids = [np.append(x, np.int32(end_id)) for x in words.tokenize(block.column("text").to_pylist())]
            ends = np.cumsum([len(x) for x in ids])
            tokens = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            starts = pa.array(before + np.append(0, ends[:-1]), pa.int64())
            before += int(ends[-1])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array([part] * len(ids), pa.int32()), starts, tokens], ["doc_id", "part", "part_start", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, part int, part_start long, tokens array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and tokens, from files of ``write_tokens``.

    Files know the ids before each document within their own part; the offsets of the parts,
    one row for each write task, are summed up here.
    """
    stored = spark.read.schema("doc_id long, part int, part_start long, tokens array<int>").orc(path)
    totals = stored.groupBy("part").agg(F.max(F.col("part_start") + F.size("tokens")).alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = totals.select("part", before.alias("offset"))
    return stored.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "tokens")


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens, and the CRC-32 of each document's ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
            parts = np.split(values.astype("<u4"), ends[:-1])
            sums = pa.array([zlib.crc32(part.tobytes()) for part in parts[: len(lists)]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), lists.value_lengths().cast(pa.int64()), sums], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
