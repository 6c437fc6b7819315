"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (chunk_dedup, decontaminate, jaccard_join, language, lexical_search, packing, pii, quality_model, quality_rules,
                          suffix_dedup, token_alignment, toxicity, vector_graph)


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = _table(spark, base, "documents")
    return pii.find(docs, pii.train(docs))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity categories of every document, learnt from the labelled ones."""
    docs = _table(spark, base, "documents")
    return toxicity.score(docs, toxicity.train(docs, _table(spark, base, "labels")))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items (as a digest of their ids)."""
    found = decontaminate.report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_language(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document.  One third of the documents, by a checksum of the id, is held out of training."""
    docs = _table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def rule_based_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of every document, and whether the weighed votes of the rules keep it."""
    found = quality_rules.judge(_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good")


def learned_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by its text and by what is known about its page."""
    docs = _table(spark, base, "documents")
    return quality_model.score(docs, quality_model.train(docs, _table(spark, base, "labels")))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(_table(spark, base, "documents"))


def chunk_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the chunks that an earlier document has."""
    return chunk_dedup.dedupe(_table(spark, base, "documents"))


def substring_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without 50-byte strings that an earlier document has, as a digest."""
    return suffix_dedup.dedupe(_table(spark, base, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent."""
    return jaccard_join.groups(_table(spark, base, "documents"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align(_table(spark, base, "documents"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(lexical_search.build(_table(spark, base, "documents")), _table(spark, base, "benchmark"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, among all of them."""
    vectors = _table(spark, base, "embeddings")
    return vector_graph.search(*vector_graph.build(vectors), vectors.where("vec_id % 50 = 0"))
