"""Log probabilities of texts under an interpolated modified Kneser-Ney model of word pairs or triples.

Tasks count words and n-grams and pass them on as sorted runs, so a pair is shuffled once,
in about six bytes.  Triples are dealt by their last two words, so the task that merges them also
knows how many different words stand before each pair.  The tasks that merge these runs store the counts as arrays sorted by
hash in the shared folder.  Workers map the arrays into memory, which loads only the pages that
they touch, and work out each probability from the counts.

In an n-gram, 32 bits stand for each word.  With tens of millions of distinct words, a few in a
hundred share them with another and are counted together there.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import mixed, scratch_path, text_blocks, words, written

#: Bytes of training text for one part of the arrays, which bounds what one task merges.
PART_BYTES = 12_000_000
#: Words a task gathers before it passes their counts on.
RUN_TOKENS = 3_000_000
#: Bytes of text that a task works on at once; finding their words takes some fifty times as much memory.
BLOCK_BYTES = 1_000_000
END_WORD = mixed(np.array([2**40 + 1], np.uint64))[0]

#: The stored tables and their columns.  HALVES has, for the 32 bits that stand for a word in an n-gram: different
#: words before it; words after it; different words that come after it once, twice and more often.  CONTEXTS has the
#: last four for pairs.  In a model of triples, PAIRS counts the different words before a pair, but all occurrences of one that starts a text.
WORDS, PAIRS, TRIPLES, HALVES, CONTEXTS = "words", "pairs", "triples", "halves", "contexts"
COLUMNS = {WORDS: 1, PAIRS: 1, TRIPLES: 1, HALVES: 5, CONTEXTS: 4}
#: Tables with many rows, whose counts take half the room.
SHORT = {PAIRS, TRIPLES, CONTEXTS}
HALF_BITS = np.uint64(32)
#: An odd factor spreads keys over all parts; its inverse brings them back.
SPREAD = np.uint64(0x9E3779B97F4A7C15)
GATHER = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

RUNS = "name string, part int, keys binary, counts binary"
RUN_FIELDS = ["name", "part", "keys", "counts"]


def word_keys(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's words and its end, and where each text starts."""
    starts, _, fingerprints = words(data, ends)
    last = np.searchsorted(starts, ends)
    return np.insert(fingerprints, last, END_WORD), np.append(0, last[:-1]) + np.arange(len(ends))


def word_before(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The word before each token; before a text's first one stands an end."""
    before = np.roll(tokens, 1)
    before[starts] = END_WORD
    return before


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return ((before >> HALF_BITS << HALF_BITS) | (tokens >> HALF_BITS)) * SPREAD


def triple_keys(pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of triples from those of their last two words and the 32 bits of the first; both lie in the same part."""
    return (pairs >> HALF_BITS << HALF_BITS) | (mixed(pairs ^ mixed(first + np.uint64(1))) >> HALF_BITS)


def half_keys(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> HALF_BITS) * SPREAD


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that holds each key; sorted keys have sorted parts."""
    return ((keys >> HALF_BITS) * np.uint64(parts) >> HALF_BITS).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sums of their rows of counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed(numbers: np.ndarray) -> bytes:
    """Rows of 64-bit numbers with all first bytes first, then all second ones; bytes that are 0 in every row are left out.

    Small numbers then take little memory wherever runs are sorted and merged.  The first eight bytes tell which are there.
    """
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T
    used = planes.any(axis=1)
    used[0] = True
    return np.packbits(used, bitorder="little").tobytes().ljust(8, b"\0") + planes[used].tobytes()


def unpacked(data: pa.Scalar, kind: type, width: int) -> np.ndarray:
    """The rows that went into ``packed``."""
    stored = np.frombuffer(data.as_buffer(), np.uint8)
    if not len(stored):
        return np.zeros((0, width), kind)
    used = np.unpackbits(stored[:8], bitorder="little")[: 8 * width].astype(bool)
    planes = stored[8:].reshape(used.sum(), -1)
    rows = np.zeros((planes.shape[1], 8 * width), np.uint8)
    rows[:, used] = planes.T
    return rows.view(kind)


def as_runs(name: str, keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple]:
    """Sorted keys, as steps from one to the next, and their counts: one row for each part that has any."""
    cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield name, part, packed(np.diff(keys[a:b], prepend=np.uint64(0))), packed(counts[a:b])


def mapped(path: str) -> np.ndarray:
    """The bytes of a file, loaded as they are touched; holds no file open, however many there are."""
    with open(path, "rb") as file:
        if not os.fstat(file.fileno()).st_size:
            return np.zeros(0, np.uint8)
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), np.uint8)


def followers(place: np.ndarray, times: np.ndarray, rows: int) -> list[np.ndarray]:
    """For each context: what comes after it in all, and the n-grams that come once, twice and more often."""
    return [np.bincount(place, weights, rows).astype(np.int64) for weights in (times, times == 1, times == 2, times > 2)]


def half_counts(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What HALVES holds for the words of distinct pairs, from how often each pair occurs."""
    both = pairs * GATHER
    halves, place = np.unique(np.concatenate([both << HALF_BITS >> HALF_BITS, both >> HALF_BITS]) * SPREAD, return_inverse=True)
    after, before = place[: len(both)], place[len(both) :]
    return halves, np.stack([np.bincount(after, minlength=len(halves)), *followers(before, times, len(halves))], axis=1)


def triple_counts(pairs: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[tuple, tuple]:
    """What PAIRS and CONTEXTS hold, from distinct triples (see ``triple_keys``) and how often each occurs."""
    middle = pairs * GATHER >> HALF_BITS
    contexts, place = np.unique((first << HALF_BITS | middle) * SPREAD, return_inverse=True)
    weights = np.where(middle == END_WORD >> HALF_BITS, times, 1)
    return summed(pairs, weights[:, None]), (contexts, np.stack(followers(place, times, len(contexts)), axis=1))


@dataclass
class StoredCounts:
    """Sorted hash arrays in the shared folder: a file for each table and part, with its keys and then its counts."""

    uri: str
    parts: int
    opened: dict = field(default_factory=dict)

    @property
    def is_local(self) -> bool:
        return isinstance(FileSystem.from_uri(self.uri)[0], LocalFileSystem)

    def save(self, name: str, part: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write one part; a repeated attempt replaces it with the same rows."""
        system, folder = FileSystem.from_uri(self.uri)
        attempt = f"{folder}/attempt-{os.urandom(8).hex()}"
        system.create_dir(folder)
        with system.open_output_stream(attempt) as file:
            file.write(keys.tobytes())
            file.write(counts.astype(np.float32 if name in SHORT else np.float64).tobytes())
        system.move(attempt, f"{folder}/{name}-{part}")

    def open(self, name: str, part: int) -> tuple[np.ndarray, np.ndarray]:
        if (name, part) not in self.opened:
            file = f"{name}-{part}"
            path = f"{FileSystem.from_uri(self.uri)[1]}/{file}" if self.is_local else SparkFiles.get(file)
            kind, width = np.dtype(np.float32 if name in SHORT else np.float64), COLUMNS[name]
            # Every part has a file, so a missing one is an error.
            data = mapped(path)
            rows = len(data) // (8 + kind.itemsize * width)
            self.opened[name, part] = data[: rows * 8].view(np.uint64), data[rows * 8 :].view(kind).reshape(rows, width)
        return self.opened[name, part]

    def look_up(self, name: str, keys: np.ndarray) -> np.ndarray:
        """The stored counts of each key; zeros where it has none."""
        wanted, place = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), COLUMNS[name]))
        cuts = np.searchsorted(part_of(wanted, self.parts), np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            stored, counts = self.open(name, int(part))
            if len(stored):
                own = wanted[cuts[part] : cuts[part + 1]]
                at = np.minimum(np.searchsorted(stored, own), len(stored) - 1)
                found[cuts[part] : cuts[part + 1]] = np.where((stored[at] == own)[:, None], counts[at], 0)
        return found[place]


def count_runs(texts: DataFrame, parts: int, order: int) -> DataFrame:
    """Words and n-grams of all texts, counted within tasks.  Runs of triples hold their last two words, and the first one beside the count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            tokens, pairs, first = (np.concatenate(x) for x in zip(*held, strict=True))
            runs = [(WORDS, *np.unique(tokens, return_counts=True))]
            if order == 2:
                runs.append((PAIRS, *np.unique(pairs, return_counts=True)))
            else:
                _, one, counts = np.unique(triple_keys(pairs, first), return_index=True, return_counts=True)
                runs.append((TRIPLES, pairs[one], np.stack([counts, first[one].astype(np.int64)], axis=1)))
            for run in runs:
                for row in as_runs(*run, parts):
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], RUN_FIELDS).cast(RUN_SCHEMA)

        for _, data, ends in text_blocks(batches, size=BLOCK_BYTES):
            tokens, starts = word_keys(data, ends)
            before = word_before(tokens, starts)
            first = word_before(before, starts) >> HALF_BITS if order == 3 else tokens[:0]
            held.append((tokens, pair_keys(before, tokens), first))
            size += len(tokens)
            if size >= RUN_TOKENS:
                yield from counted()
                held, size = [], 0
        if held:
            yield from counted()

    return texts.mapInArrow(run, RUNS)


RUN_SCHEMA = pa.schema([("name", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
#: Rows, sum of the first column, and how many rows have 1, 2, 3 and 4 there.
SUMMARY = ["n", "total", "n1", "n2", "n3", "n4"]


def merge_runs(runs: DataFrame, stored: StoredCounts) -> DataFrame:
    """Store the sums of all runs.  Returns a summary of each part (keys NULL), and runs of HALVES and CONTEXTS from n-grams."""

    def merge(table: pa.Table) -> pa.Table:
        name, part = table["name"][0].as_py(), table["part"][0].as_py()
        keys = np.concatenate([np.cumsum(unpacked(x, np.uint64, 1)[:, 0], dtype=np.uint64) for x in table["keys"]])
        counts = np.concatenate([unpacked(x, np.int64, 2 if name == TRIPLES else COLUMNS[name]) for x in table["counts"]])
        rows = []

        def store(name: str, keys: np.ndarray, counts: np.ndarray) -> None:
            stored.save(name, part, keys, counts)
            first = counts[:, 0]
            rows.append((name, part, None, None, [len(keys), int(first.sum()), *(int((first == i).sum()) for i in range(1, 5))]))
            if name == PAIRS:
                rows.extend((*run, None) for run in as_runs(HALVES, *half_counts(keys, first), stored.parts))

        if name == TRIPLES:
            first, triples = counts[:, 1].astype(np.uint64), triple_keys(keys, counts[:, 1].astype(np.uint64))
            one = np.unique(triples, return_index=True)[1]
            triples, times = summed(triples, counts[:, :1])
            pairs, contexts = triple_counts(keys[one], first[one], times[:, 0])
            store(TRIPLES, triples, times)
            store(PAIRS, *pairs)
            rows += [(*run, None) for run in as_runs(CONTEXTS, *contexts, stored.parts)]
        else:
            store(name, *summed(keys, counts))
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), out, strict=True)], schema=out)

    out = RUN_SCHEMA.append(pa.field("summary", pa.list_(pa.int64())))
    return written(runs.groupBy("name", "part").applyInArrow(merge, f"{RUNS}, summary array<long>"), "counts")


def summary(merged: DataFrame, name: str) -> dict[str, int]:
    sums = [F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)).alias(x) for i, x in enumerate(SUMMARY)]
    return merged.where((F.col("name") == name) & F.col("summary").isNotNull()).agg(*sums).first().asDict()


def discounts(seen: dict[str, int]) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, by how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(seen[f"n{i}"], 1) for i in range(1, 5))
    share = n1 / (n1 + 2 * n2)
    cuts = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
    return np.array([0, *(min(max(cut, 0.05), i - 0.05) for i, cut in enumerate(cuts, 1))])


@dataclass
class WordModel:
    """Probability of a word after others: discounted counts of triples (if kept) and pairs, then different words before it, then all words alike."""

    stored: StoredCounts
    tokens: int
    distinct: int
    pair_cuts: np.ndarray
    half_cuts: np.ndarray
    pairs: int
    left_over: float
    triple_cuts: np.ndarray | None = None

    def log_probabilities(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        before = word_before(tokens, starts)
        halves = self.stored.look_up(HALVES, np.append(half_keys(tokens), half_keys(np.array([END_WORD]))))
        contexts, follows = halves[:-1, 0], np.roll(halves[:-1, 1:], 1, axis=0)
        follows[starts] = halves[-1, 1:]
        cut = self.half_cuts[np.minimum(contexts, 3).astype(np.int64)]
        lower = (contexts - cut) / max(self.pairs, 1) + self.left_over / (self.distinct + 1)
        pairs = pair_keys(before, tokens)
        likely = interpolated(self.stored.look_up(PAIRS, pairs)[:, 0], follows, self.pair_cuts, lower)
        if self.triple_cuts is not None:
            first = word_before(before, starts)
            count = self.stored.look_up(TRIPLES, triple_keys(pairs, first >> HALF_BITS))[:, 0]
            likely = interpolated(count, self.stored.look_up(CONTEXTS, pair_keys(first, before)), self.triple_cuts, likely)
        return np.log10(likely)


def interpolated(count: np.ndarray, follows: np.ndarray, cuts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of n-grams in what follows their contexts; what the discounts leave is dealt by ``lower``."""
    own, total = count - cuts[np.minimum(count, 3).astype(np.int64)], follows[:, 0]
    return np.where(total > 0, (own + follows[:, 1:] @ cuts[1:] * lower) / np.maximum(total, 1), lower)


def empty_runs(texts: DataFrame, parts: int, names: list[str]) -> DataFrame:
    """A run without keys for every table and part, so that parts without words are stored too."""
    every = texts.sparkSession.range(parts).withColumn("name", F.explode(F.array(*map(F.lit, names))))
    nothing = F.lit(b"").cast("binary")
    return every.select("name", F.col("id").cast("int").alias("part"), nothing.alias("keys"), nothing.alias("counts"))


def fit_model(texts: DataFrame, order: int = 2) -> WordModel:
    """Count all of ``texts`` and store the model of pairs (``order`` 2) or triples (3) in the shared folder."""
    if order not in (2, 3):
        raise ValueError(f"order must be 2 or 3, not {order}")
    grams, derived = (PAIRS, [HALVES]) if order == 2 else (TRIPLES, [HALVES, CONTEXTS])
    spark = texts.sparkSession
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    uri = scratch_path(spark, "model")
    stored = StoredCounts(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}", max(1, -(-size // PART_BYTES)))
    merged = merge_runs(count_runs(texts, stored.parts, order).unionByName(empty_runs(texts, stored.parts, [WORDS, grams])), stored)
    halves = merge_runs(merged.where("keys IS NOT NULL").drop("summary").unionByName(empty_runs(texts, stored.parts, derived)), stored)
    if not stored.is_local:
        for row in merged.unionAll(halves).where("summary IS NOT NULL").select("name", "part").toLocalIterator():
            spark.sparkContext.addFile(f"{stored.uri}/{row.name}-{row.part}")
    all_words, all_pairs, seen = summary(merged, WORDS), summary(merged, PAIRS), summary(halves, HALVES)
    cuts = discounts(seen)
    # Every word of a training text comes after another or an end, so each has a word before it.
    taken = cuts[1] * seen["n1"] + cuts[2] * seen["n2"] + cuts[3] * (seen["n"] - seen["n1"] - seen["n2"])
    left_over = taken / seen["total"] if seen["total"] else 1.0
    triple_cuts = discounts(summary(merged, TRIPLES)) if order == 3 else None
    return WordModel(stored, all_words["total"], all_words["n"], discounts(all_pairs), cuts, seen["total"], left_over, triple_cuts)


def score_texts(docs: DataFrame, train_on: str, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Word counts and log10 probabilities of every row of ``docs``, learnt from those that meet ``train_on``.

    ``train_on`` is a SQL condition on doc_id.  Returns doc_id, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (smoothed word frequencies) and
    score (the n-gram model).  ``order`` 2 counts pairs of words; 3 counts triples, which predict
    better and take about twice the disk.  NULL texts count as empty and hold just the end.  Repeated rows
    count each time.  All words unseen in training share one probability.  Without training
    texts there is no other word, so every score is 0.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = fit_model(texts.where(train_on), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches, size=BLOCK_BYTES):
            tokens, starts = word_keys(data, ends)
            counts = model.stored.look_up(WORDS, tokens)[:, 0]
            base = np.log10((counts + 1) / (model.tokens + model.distinct + 1))
            columns = [
                block.column("doc_id"), pa.array(np.diff(np.append(starts, len(tokens)))), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                pa.array(np.full(len(ends), model.tokens, np.int64)), pa.array(np.add.reduceat(base, starts)),
                pa.array(np.add.reduceat(model.log_probabilities(tokens, starts), starts)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return texts.mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
