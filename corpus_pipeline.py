"""Turns raw documents into packed training sequences, in stages that each work on what the last one kept.

Every stage is a function of (spark, documents, tables_dir). Its result is written and
read again before the next one starts, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import line_dedup, packing, secret_scan, shingle_join, toxicity
from deskpulse.llm.queries import table, vocabulary
from deskpulse.session import materialize


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that score as toxic, having learned from all labelled ones."""
    scored = toxicity.score_toxicity(documents, table(spark, tables_dir, "labels"), F.lit(True))
    return scored.where("predicted = 0").select("document.*")


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that repeat others, and documents of which nothing else is left."""
    return line_dedup.deduplicate_lines(documents).where("not emptied").select("document.*")


def drop_similar_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = shingle_join.similar_documents(documents)
    others = groups.where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(documents.columns)


def hide_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact_secrets(documents)


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, related documents side by side."""
    return packing.pack_documents(documents, vocabulary("word_bpe_49k.json"), length=2048, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", drop_similar_documents),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written as Parquet and read again."""
    documents = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir), name)
    return documents
