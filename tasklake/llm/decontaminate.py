"""Benchmark decontamination: find short test items inside documents of any length.

Each item is represented by the smallest of its shingle hashes.  How many
depends on the item's size: a text that contains the required share of the
item's shingles must contain at least one of them, so no leak is missed.
Candidates are then verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklake.llm.words import SHINGLE_WORDS, computed_once, join_small, split_words, windows
from tasklake.session import cut_lineage

#: Share of an item's distinct shingles that a document must contain.
CONTAINMENT = 0.75


def _with_words(frame: DataFrame) -> DataFrame:
    return frame.withColumn("words", split_words(F.lower(F.coalesce("body", F.lit("")))))


def _shingle_hashes(frame: DataFrame) -> DataFrame:
    """Add ``hashes``: a 64-bit hash of each shingle of ``body``."""
    hashed = _with_words(frame).withColumn("codes", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    return hashed.withColumn("hashes", computed_once(windows("codes", lambda i: F.xxhash64(
        *[F.get("codes", i + k) for k in range(SHINGLE_WORDS)])))).drop("codes")


def _shingles(frame: DataFrame) -> DataFrame:
    """Add ``shingles``: the distinct shingles of ``body`` as texts."""
    return _with_words(frame).withColumn("shingles", computed_once(F.array_distinct(windows(
        "words", lambda i: F.array_join(F.slice("words", i + 1, SHINGLE_WORDS), " "))))).drop("words")


def _signatures(items: DataFrame, containment: float) -> DataFrame:
    """(hash, item_id): for an item of q shingles, the q - ceil(containment * q) + 1 smallest hashes."""
    hashed = _shingle_hashes(items).withColumn("hashes", F.array_sort(F.array_distinct("hashes")))
    q = F.size("hashes")
    kept = F.slice("hashes", 1, (q - F.ceil(q * F.lit(containment) - 1e-9) + 1).cast("int"))
    return hashed.where(q > 0).select("item_id", F.explode(kept).alias("hash")).distinct()


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and contained item: doc_id, text_hash, item_id and ``contained`` (a share).

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are ignored.  Words are compared without regard to case.  Items without
    words match nothing, and items under five words match only a document of
    exactly those words.  Repeated documents are all reported.
    """
    items = items.select("item_id", F.col("text").alias("body")).distinct()
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").alias("body"))
    signatures = cut_lineage(_signatures(items, containment))
    probes = _shingle_hashes(docs).select("text_hash", F.explode("hashes").alias("hash"))
    pairs = cut_lineage(join_small(probes, signatures, "hash").select("text_hash", "item_id").distinct())
    wanted = _shingles(items).select(F.col("item_id").alias("wanted_id"), F.col("shingles").alias("of_item"))
    texts = join_small(docs, cut_lineage(pairs.select("text_hash").distinct()), "text_hash")
    found = (_shingles(texts).drop("body").join(pairs, "text_hash")
             .join(wanted, F.col("item_id").eqNullSafe(F.col("wanted_id"))))
    share = F.size(F.array_intersect("of_item", "shingles")) / F.size("of_item")
    return found.select("doc_id", "text_hash", "item_id", share.alias("contained")).where(
        F.col("contained") >= containment - 1e-9).distinct()


def remove_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item; all columns stay as they are."""
    leaked = cut_lineage(find_leaks(docs, items, containment).select("text_hash").distinct())
    hashed = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    return join_small(hashed, leaked, "text_hash", "left_anti").select("row.*")
