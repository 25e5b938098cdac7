"""Turn raw documents into clean, tokenised training text, stage by stage.

``run(spark, data_dir)`` applies the stages to the ``documents`` table. Each stage takes what the one before
kept, written to the shared folder, and all but the last return the columns of ``documents``.
Rows without an id are judged by their own text; where a stage removes documents by id, they stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from plandelta.llm import bpe, decontamination, quality, secrets, simhash
from plandelta.session import materialise


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return quality.judge(quality.measure(docs)).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and repeated rows once."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).distinct()


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark question."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every credential."""
    clean = secrets.redact(secrets.find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``intact`` says that they decode to its very text."""
    coded = docs.select("doc_id", "lang", "source", "text", bpe.Codec(spark).round_trip(F.col("text")).alias("coded"))
    intact = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), "coded.ids", intact.alias("intact"))


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
