"""Quality scores of texts by votes of the most similar labelled texts.

A text becomes a latent-semantic vector: counts of three neighbouring character kinds and of
hashed words, weighted by rarity and projected on the main directions of a bounded labelled sample.  The
sample's vectors and labels are broadcast, every text is compared with all of them in
blocks, and the nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common import text_blocks, words

#: Labelled texts to learn from (half of each label where there are enough), and their vectors' length.
SAMPLE_SIZE = 4_000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Cosines are raised to this power, so that a near match outweighs several distant ones.
SHARPNESS = 8

#: Kinds of characters; every byte of a non-ASCII letter counts as a letter, all others as "other".
KINDS = [" ", "\n\r", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!", "?", "'\"`", "-_/", "()[]{}<>", "|", "#$%&*+=@^~\\"]
OTHER_KIND = len(KINDS)
#: Runs of three kinds, the characters of words that repeat the word before them, and those of words in each of 1,024 hash bins.
RUNS, WORD_BINS = 16**3, 1024
FEATURES = RUNS + 1 + WORD_BINS
#: Characters of an average good text added to each text, so that a few odd characters don't decide on a short one.
BACKGROUND = 60


def kind_table() -> np.ndarray:
    table = np.full(256, OTHER_KIND, dtype=np.uint16)
    for kind, characters in enumerate(KINDS):
        table[np.frombuffer(characters.encode(), dtype=np.uint8)] = kind
    table[128:] = 2
    return table


def kind_counts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Counts of each run of three character kinds and of hashed words, one row for each text of the buffer."""
    kinds = kind_table()[data]
    runs = np.zeros(len(data), dtype=np.uint16)
    if len(data) > 2:
        runs[:-2] = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
    starts, stops, fingerprints = words(data, ends)
    text = np.searchsorted(ends, starts, "right")
    again = np.flatnonzero((fingerprints[1:] == fingerprints[:-1]) & (text[1:] == text[:-1])) + 1
    repeated = np.concatenate([[0], np.cumsum(stops[again] - starts[again])])
    counts = np.zeros((len(ends), FEATURES), dtype=np.float32)
    start = 0
    for row, end in enumerate(ends):
        if end - start > 2:
            counts[row, :RUNS] = np.bincount(runs[start : end - 2], minlength=RUNS)
        start = end
    inside = np.searchsorted(starts[again], np.concatenate([[0], ends]))
    counts[:, RUNS] = np.diff(repeated[inside])
    bins = text * WORD_BINS + (fingerprints >> np.uint64(54)).astype(np.int64)
    counts[:, RUNS + 1 :] = np.bincount(bins, stops - starts, len(ends) * WORD_BINS).reshape(len(ends), WORD_BINS)
    return counts


@dataclass
class QualityModel:
    """The fitted projection and the labelled vectors; a few MB whatever the corpus."""

    background: np.ndarray
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(weighted(counts + self.background, self.rarity) @ self.directions)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of similarity-weighted votes for label 1; texts without any similar one get the prior."""
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        cosine = self.embed(counts) @ self.vectors.T
        nearest = min(NEIGHBOURS, cosine.shape[1])
        chosen = np.argpartition(-cosine, nearest - 1, axis=1)[:, :nearest]
        votes = np.maximum(np.take_along_axis(cosine, chosen, axis=1).astype(np.float64), 0) ** SHARPNESS
        total = votes.sum(axis=1)
        share = (votes * self.labels[chosen]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(total > 0, share, self.prior), 0, 1)


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """``counts``, changed to square roots of relative counts times rarity: long texts don't outweigh short ones."""
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    np.sqrt(counts, out=counts)
    counts *= rarity
    return counts


def main_directions(terms: np.ndarray, count: int) -> np.ndarray:
    """The first right singular vectors of ``terms``, by orthogonal iteration on a few more than needed."""
    width = min(count + 12, *terms.shape)
    basis = np.random.default_rng(5).normal(size=(terms.shape[1], width)).astype(np.float32)
    for _ in range(8):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    turn = np.linalg.svd(terms @ basis, full_matrices=False)[2]
    return (basis @ turn.T)[:, :count]


def unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def fit_model(counts: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Latent-semantic analysis of the sample's counts: rarity weights, then the main directions."""
    if not len(labels):
        return QualityModel(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32), np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), labels, 0.5)
    texts_with = (counts > 0).sum(axis=0)
    rarity = np.log((1 + len(counts)) / (1 + texts_with)) + 1
    good = (labels == 1 if (labels == 1).any() else np.ones(len(labels))).astype(np.float32) @ counts
    background = (BACKGROUND * good / max(good.sum(), 1)).astype(np.float32)
    terms = weighted(counts + background, rarity.astype(np.float32))
    directions = main_directions(terms, DIMENSIONS)
    return QualityModel(background, rarity.astype(np.float32), directions, unit(terms @ directions), labels.astype(np.float64), float(labels.mean()))


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and labels of up to ``size`` labelled texts, drawn by a hash of the id, half of each label if there are enough."""
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    order = F.xxhash64(F.lit(3), "doc_id")
    halves = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(size // 2) for label in (0, 1)]
    chosen = F.broadcast(halves[0].unionAll(halves[1]))
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches):
            counts = kind_counts(data, ends)
            packed = pa.array([zlib.compress(row.astype("<u4").tobytes(), 1) for row in counts], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("label"), packed], ["doc_id", "label", "counts"])

    rows = texts.mapInArrow(count, "doc_id long, label int, counts binary").orderBy("doc_id").limit(size).collect()
    counts = np.zeros((len(rows), FEATURES), np.float32)
    for count, row in zip(counts, rows, strict=True):
        count[:] = np.frombuffer(zlib.decompress(row.counts), "<u4")
    return counts, np.array([r.label for r in rows], dtype=np.float64)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """doc_id and score (0 to 1, higher: label 1 is likelier) of every row of ``docs``.

    ``labels`` holds ids with label 0 or 1; other labels and NULL ids are ignored, and of
    repeated ids the larger label counts.  At most ``sample_size`` labelled texts are
    learned from.  NULL texts count as empty.  Empty and very short texts score like an average
    text of label 1, as too little speaks against them; a text that resembles no labelled one
    scores the sample's share of label 1 (0.5 without labels).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    given = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    model = docs.sparkSession.sparkContext.broadcast(fit_model(*labelled_sample(texts, given, sample_size)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches):
            scores = pa.array(model.value.score(kind_counts(data, ends)), pa.float64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), scores], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double")
