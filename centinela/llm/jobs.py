"""The text jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.llm import (chat_templates, contamination, fingerprints, language, licenses,
                           near_duplicates, neighbours, packing, quality, ranked_search,
                           token_counts, tokenizer_alignment, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that models don't learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.tiktoken"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality, given its text and its source."""
    return quality.judge_documents(_table(spark, folder, "documents"),
                                   _table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"),
                                         F.col("vec_id") % 100 == 0)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count under a unigram vocabulary."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), 3, 85)


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.license_summary(_table(spark, folder, "documents"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"))
    model = language.fit_languages(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"),
                        language.predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.rejected")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item."""
    return contamination.contaminated_documents(_table(spark, folder, "documents"),
                                                _table(spark, folder, "benchmark"))


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic, learned from those that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~apart))
    return docs.select("doc_id", apart.alias("held_out"),
                       toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= toxicity.REJECT_FROM).cast("int"))


def fingerprint_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of nearly equal fingerprints."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align in every document."""
    return tokenizer_alignment.align_tokenizers(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
        tokenizer_file("piece_bpe_32k.model"))


def rank_documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"),
                                        _table(spark, folder, "benchmark"))
