"""The text operators applied to whole corpus tables with production parameters.

Every function takes the session and the folder of the tables. Tokenizer files are looked up in the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.llm import (byte_pairs, contamination, filter_audit, language_model, overlap_join,
                               packing, pivot_search, quality_model, quality_votes, unigram_counts, wavelet, whitening)
from civic_metrics.llm.common import id_hash, read_table
from civic_metrics.session import checkpoint_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram-model tokens of every document."""
    return unigram_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_hash() % 3 != 1)
    scored = quality_model.score(docs, quality_model.train(docs, labels))
    return scored.select("doc_id", (id_hash() % 3 == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best other vectors, by inner product, for every fiftieth vector id."""
    table = read_table(spark, folder, "embeddings")
    vectors = table.where(pivot_search.usable("embedding")).select(
        "vec_id", pivot_search.quantised("embedding").alias("vector"))
    return pivot_search.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out from the counts."""
    scored = language_model.score(read_table(spark, folder, "documents"), id_hash() % 7 != 2)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level ids of every document and the texts they decode to, as digests."""
    return byte_pairs.round_trip(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, votes and verdict of the quality rules for every document."""
    return quality_votes.judge(read_table(spark, folder, "documents")).select(
        "doc_id", *quality_votes.COUNTS, "base_failed", "kept", "votes", "good_probability")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as wavelet matrices and summarise what the files give back."""
    path = posixpath.join(checkpoint_dir(spark), f"token-store-{uuid.uuid4().hex}")
    wavelet.write_index(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return wavelet.read_documents(wavelet.read_index(spark, path)).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  end_id=2, capacity=1024)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return overlap_join.components(read_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per source, in all 120 orders they can be applied in."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, at unit variance."""
    table = read_table(spark, folder, "embeddings")
    return whitening.whiten(table.where(pivot_search.usable("embedding")).select(
        "vec_id", pivot_search.quantised("embedding").alias("vector")), components=4)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and which items these are."""
    found = contamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hits = F.aggregate("passages", F.lit(0).cast("long"), lambda total, passage: total + passage.words)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
