"""The corpus operators as jobs over the tables of one data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe, token_store
from feedlens.llm.chat import format_chats
from feedlens.llm.common import fresh, read_table, scratch_path
from feedlens.llm.exact_dedup import exact_duplicates
from feedlens.llm.importance import importance_draw
from feedlens.llm.jaccard_join import near_duplicates
from feedlens.llm.language_model import score_texts
from feedlens.llm.line_dedup import repeated_lines
from feedlens.llm.mixing import mix_sources
from feedlens.llm.neighbours import nearest_neighbours
from feedlens.llm.quality import score_quality
from feedlens.llm.top_products import top_products
from feedlens.llm.vector_codes import compress, with_group_errors

#: A text scoring at least this much is good enough to train on.
GOOD_SCORE = 0.7


def held_out(parts: int) -> Column:
    """Whether a document is kept out of training: a fixed share of ids, chosen by checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of ``documents``: rows repeated so that small sources gain weight."""
    return mix_sources(read_table(spark, data_dir, "documents"), copy_col="copy")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, and how many rows share it."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of ``conversations`` as one chat text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each of ``documents``, learnt from three quarters of ``labels``."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scores = score_quality(docs, labels.where(~held_out(4)))
    return scores.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose quality score is too low; rows with a NULL id stay."""
    bad = fresh(docs, "bad_id")
    rejected = score_quality(docs, labels.where(~held_out(4))).where(F.col("score") < GOOD_SCORE)
    rejected = rejected.select(F.col("doc_id").alias(bad)).distinct()
    return docs.join(rejected, docs["doc_id"] == rejected[bad], "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each of ``documents`` belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def checked_tokens(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids, and the characters that they decode to, for each of ``docs``.

    NULL texts have no ids; NULL and repeated ids keep their rows.
    """
    tokens = bpe.encode(docs, bpe.read_vocabulary(tokenizer_path()), decoded=True)
    return tokens.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.length("decoded").alias("n_chars"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    tokens = bpe.encode(read_table(spark, data_dir, "documents"), bpe.read_vocabulary(tokenizer_path()), decoded=True)
    count, digest = (F.length("ids") / 4).cast("long"), F.sha2("decoded", 256)
    return tokens.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), digest.alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` to ORC, each document ended by id 2, and check what the files hold."""
    path = scratch_path(spark, "tokens")
    with open(tokenizer_path(), encoding="utf-8") as file:
        token_store.write_tokens(read_table(spark, data_dir, "documents"), path, file.read(), end_id=2)
    return token_store.checksums(token_store.read_tokens(spark, path))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each of ``documents`` is under a language model of six sevenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 7 <> 2")
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of ``documents`` that repeats an earlier one, up to a changed word."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth one of ``embeddings``, in whole numbers."""
    return top_products(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``embeddings`` compressed to 16 bytes each, with the error for each vector and for each label."""
    compressed = compress(read_table(spark, data_dir, "embeddings"), keep=("label",))
    rows = with_group_errors(compressed.codes, "label", "label_error")
    return rows.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(compressed.digest()).alias("codebooks_sha256"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of ``documents``, drawn for their likeness to the texts of ``benchmark``."""
    return importance_draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
