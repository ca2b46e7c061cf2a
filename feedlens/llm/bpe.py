"""Byte-level BPE: texts to token ids and back, with an index of pair occurrences.

A task splits its texts into pieces and lists the distinct ones once.  An index maps every
mergeable pair to all its positions in those pieces.  Active ranks are applied in ascending
order, each to all its positions at once, and only the lists of the pairs next to a merge
change.  A merge can only enable higher ranks, so one ascending pass gives the same ids as
merging piece by piece.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.llm.common import text_blocks

#: How byte-level vocabularies cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts whose pieces a task indexes together.
INDEXED_BYTES = 6_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, as character to byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """A merge table as arrays, small enough to broadcast."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray
    token_bytes: list[bytes]
    special: dict[str, int]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1 where the pair never merges."""
        wanted = left.astype(np.int64) * len(self.token_bytes) + right
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[place] == wanted, self.ranks[place], -1)


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids, alphabet = spec["model"]["vocab"], byte_characters()
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    token_bytes = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for token, number in (ids | special).items():
        token_bytes[number] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
    byte_ids = np.zeros(256, np.int32)
    for character, byte in alphabet.items():
        byte_ids[byte] = ids[character]
    lefts = np.array([ids[a] for a, _ in merges], np.int32)
    rights = np.array([ids[b] for _, b in merges], np.int32)
    pairs = lefts.astype(np.int64) * len(token_bytes) + rights
    order = np.argsort(pairs)
    return Vocabulary(
        byte_ids, pairs[order], order.astype(np.int32), lefts, rights, np.array([ids[a + b] for a, b in merges], np.int32), token_bytes, special
    )


class PairIndex:
    """All pieces of a task as linked symbols, with the positions of every pair that can merge."""

    def __init__(self, vocabulary: Vocabulary, pieces: list[bytes]):
        self.vocabulary = vocabulary
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.ends = np.cumsum(lengths)
        size = int(self.ends[-1]) if len(pieces) else 0
        self.symbols = vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        self.after = np.arange(1, size + 1, dtype=np.int32)
        self.before = np.arange(-1, size - 1, dtype=np.int32)
        self.after[self.ends - 1] = -1
        self.before[(self.ends - lengths)] = -1
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self.add(np.flatnonzero(self.after >= 0))

    def add(self, at: np.ndarray) -> None:
        """List the pairs that start at ``at`` under their ranks."""
        ranks = self.vocabulary.rank_of(self.symbols[at], self.symbols[self.after[at]])
        at, ranks = at[ranks >= 0], ranks[ranks >= 0].astype(np.uint16 if len(self.vocabulary.ranks) < 65_536 else np.int32)
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order].astype(np.int32), ranks[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        bounds = [0, *cuts.tolist(), len(at)]
        for start, end in itertools.pairwise(bounds) if len(at) else ():
            rank = int(ranks[start])
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions[rank].append(at[start:end])

    def merge_all(self) -> None:
        while self.active:
            rank = heapq.heappop(self.active)
            self.merge(rank, np.concatenate(self.positions.pop(rank)))

    def merge(self, rank: int, at: np.ndarray) -> None:
        """Merge the pair of ``rank`` wherever it still stands, from left to right."""
        left, right, result = (x[rank] for x in (self.vocabulary.lefts, self.vocabulary.rights, self.vocabulary.results))
        at = at[(self.symbols[at] == left) & (self.after[at] >= 0)]
        at = at[self.symbols[self.after[at]] == right]
        if left == right and len(at) > 1:
            at = np.sort(at)
            fresh_run = np.append(True, self.after[at[:-1]] != at[1:])
            run_start = np.maximum.accumulate(np.where(fresh_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        if not len(at):
            return
        gone = self.after[at]
        beyond = self.after[gone]
        self.symbols[at], self.symbols[gone] = result, -1
        self.after[at] = beyond
        self.before[beyond[beyond >= 0]] = at[beyond >= 0]
        ahead = self.before[at]
        ahead = ahead[ahead >= 0]
        self.add(np.concatenate([at[beyond >= 0], ahead[self.symbols[ahead] != result]]))

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """The remaining symbols of all pieces, and where each piece ends among them."""
        alive = self.symbols >= 0
        return self.symbols[alive], np.concatenate([[0], np.cumsum(alive)])[self.ends]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    """The token ids of each text."""
    find = regex.compile(PIECES).findall
    marks = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")
    numbers: dict[str, int] = defaultdict(itertools.count().__next__)
    listed = []
    for text in texts:
        if vocabulary.special and marks.search(text):
            parts = [[part] if part in vocabulary.special else find(part) for part in marks.split(text)]
            pieces = list(itertools.chain.from_iterable(parts))
        else:
            pieces = find(text)
        listed.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
    ordinary = [b"\0" if piece in vocabulary.special else piece.encode() for piece in numbers]
    index = PairIndex(vocabulary, ordinary)
    index.merge_all()
    tokens, ends = index.tokens()
    for piece in vocabulary.special.keys() & numbers.keys():
        tokens[ends[numbers[piece]] - 1] = vocabulary.special[piece]
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    encoded = []
    for pieces in listed:
        lengths = (ends - starts)[pieces]
        shift = np.repeat(starts[pieces] - np.cumsum(lengths) + lengths, lengths)
        encoded.append(tokens[shift + np.arange(len(shift))])
    return encoded


def decode_ids(token_bytes: list[bytes], ids: np.ndarray) -> str:
    """The text that ``ids`` stand for, special tokens included."""
    return b"".join(map(token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """doc_id and ``ids``: the token ids of each text as little-endian unsigned 32-bit integers.

    Special tokens' strings in a text become their ids.  A NULL or empty text has no ids.
    Rows, repeated ones and NULL ids included, map one to one.  ``decoded`` adds a column of
    that name with the text that the ids decode to, worked out in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "ids", "decoded"] if decoded else ["doc_id", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches, rows=100_000, size=INDEXED_BYTES):
            ids = encode_texts(shared.value, block.column("text").to_pylist())
            columns = [block.column("doc_id"), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())]
            if decoded:
                columns.append(pa.array((decode_ids(shared.value.token_bytes, x) for x in ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its ``ids`` stand for, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.token_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                block = batch.slice(start, 500)
                texts = [decode_ids(shared.value, np.frombuffer(x or b"", "<u4")) for x in block.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [*block.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
