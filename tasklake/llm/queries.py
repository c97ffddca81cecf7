"""Runnable queries over a folder of tables: each takes the session and the folder.

They apply the operators of this package to whole tables and reduce the
outputs (texts, spans, files) to ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm import (
    bpe,
    decontaminate,
    divergence,
    near_duplicates,
    quality,
    repeats,
    secrets,
    sharding,
    url_filter,
    warc,
)

#: Rules by domain and path.
URL_RULES = {
    "org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block",
}

#: Sites known for spam, which move between top-level domains.
SPAM_SITES = ["cheap-pills.example", "free-bets.example", "adult-x.example", "spam-farm.example", "casino-win.example",
              "ads-track.example"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _hex_digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind the verdict."""
    judged = quality.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"measures.{m}" for m in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of documents with near-equal bytes; equal texts share a shard."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts by kind, a digest of the pattern finds, and all spans."""
    found = secrets.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    base = F.filter("secrets", lambda s: s["kind"] < len(secrets.PATTERNS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.PATTERNS],
                        _hex_digest(joined(base)).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def _spam_domains(pages: DataFrame) -> DataFrame:
    """The domains among the pages' hosts that hold a spam site, under any top-level domain."""
    hosts = url_filter.with_host_and_path(pages).select("host").distinct()
    site = F.regexp_extract("host", r"(?:^|\.)([^.]+\.[^.]+)\.[^.]+$", 1)
    return hosts.where(site.isin(SPAM_SITES)).select(
        F.substring_index("host", ".", -3).alias("entry"), F.lit("block").alias("verdict")).distinct()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules and the domains of spam sites allow."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame([*URL_RULES.items()], "entry string, verdict string")
    judged = url_filter.judge_urls(pages, rules.union(_spam_domains(pages)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "listed_domain")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the share of each item's shingles found."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "contained")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that a reader finds in them."""
    written = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(spark, written, with_payload=False).drop("payload")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    definition = bpe.read_definition()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), definition).drop("text")
    return bpe.decode(encoded, definition).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), _hex_digest(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document's shingle set and the smallest id among its near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each source apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words in each document, those removed as repeats, and a digest of the words that stay."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", _hex_digest(F.col("kept")).alias("kept_sha256"))
