"""The operators applied to whole tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (bpe_trie, license_scan, line_dedup, merkle_manifest, packing, phrases, repetition, secret_scan, shingle_join, token_counts,
                           toxicity, vector_dedup, vector_topk)
from deskpulse.session import ship_package


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; the same path must exist on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and decoded text."""
    return bpe_trie.encode_documents(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), digests=True)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, by integer inner product, of every fiftieth vector."""
    return vector_topk.top_k_inner_product(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of every document in bytes and tokens, marking those over 512 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), limit=512)


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all vectors with equal labels."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in every document."""
    return secret_scan.secret_digests(table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every license notice in the documents, with its coverage and place."""
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out and never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out)
    return scored.select("document.doc_id", "score", "predicted", "evidence").withColumn("held_out", held_out).select("doc_id", "held_out", "score", "predicted", "evidence")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), length=2048)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat others, with the number of lines taken out of each."""
    return line_dedup.deduplicate_lines(table(spark, tables_dir, "documents")).select("document.*", "removed", "emptied")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least three quarters the same."""
    return shingle_join.similar_documents(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it passes the quality rules."""
    return repetition.quality_rules(table(spark, tables_dir, "documents"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most clearly belong together."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"), least=30, best=2000)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle leaves, roots and proofs of all documents, checked against a copy with some texts changed."""
    return merkle_manifest.check_manifest(table(spark, tables_dir, "documents"))
