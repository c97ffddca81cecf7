"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the documents that the stage before it kept,
and the folder of tables.  ``run`` writes every stage's result as Parquet, so
a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm import bpe, decontaminate, near_duplicates, quality, secrets
from tasklake.session import new_location


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    clean = secrets.redact(secrets.scan(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit numbers."""
    encoded = bpe.encode(docs.select("doc_id", "text"), bpe.read_definition())
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    written = new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{written}/{number}")
        docs = spark.read.parquet(f"{written}/{number}")
    return docs
