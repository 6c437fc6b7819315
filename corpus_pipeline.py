"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base), where ``base`` is the folder with the tables ``labels`` and ``benchmark``,
and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontaminate, jaccard_join, packing, pii, toxicity
from eventide.session import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{base}/labels.parquet")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that agree to 80 percent."""
    return jaccard_join.keep_one(docs, percent=80, words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a twentieth or more."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with personal data masked."""
    return pii.redact(docs, pii.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences made of all documents."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages on ``documents``; each result is written to the shared folder and read again by the next."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
