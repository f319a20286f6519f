"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents its predecessor kept and the folder of the
corpus tables. ``run`` applies them in order; between stages the documents are written as Parquet in
the shared checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civic_metrics.llm import overlap_join, packing, quality_model, quality_votes
from civic_metrics.llm.common import read_table, staged, with_row_key
from civic_metrics.llm.queries import tokenizer_file


def _held(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` in one, so that columns which a stage adds can't clash with them."""
    return docs.select(F.struct("*").alias("document"), "text")


def keep_good_scores(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, scores 0.5 or more.

    Null and empty texts are scored like others; repeated rows share their fate; columns of any name
    are passed on; without usable labels every document stays.
    """
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_model.score(_held(docs), model, ("document",)).where("score >= 0.5").select("document.*")


def keep_good_votes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules keep.

    Null and empty texts have no words and go; repeated rows share their fate; columns of any name are
    passed on.
    """
    return quality_votes.judge(_held(docs), ("document",)).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Ids may be missing or repeated, so rows are told apart by a key of their own. A row without an id
    stays unless it is a copy of another. Texts without words are copies of each other only if their
    ids and texts are equal. Columns of any name are passed on.
    """
    rows = with_row_key(docs.select("doc_id", "text", F.struct("*").alias("document")), "row_key")
    groups = overlap_join.components(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id", (F.col("n_shingles") == 0).alias("wordless"))
    ids = rows.select("row_key", "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.when(F.col("wordless"), F.struct("doc_id", "text_key")), F.when(~F.col("wordless"), F.col("component_id"))
    first = (ids.join(groups, "row_key").groupBy(same[0].alias("equal"), same[1].alias("near"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
             .select("first.row_key"))
    return rows.join(first, "row_key", "left_semi").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1,024 tokens.

    Null and empty texts consist of their end token; repeated rows are packed each; other columns are
    not read.
    """
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality classifier", keep_good_scores),
    ("quality rules", keep_good_votes),
    ("near copies", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
