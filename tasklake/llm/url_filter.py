"""URL rules answered by a Bloom filter cascade instead of a join.

A cascade stores a set of listed keys exactly, relative to a known universe
of keys: level 0 is a Bloom filter of the listed keys, level 1 one of the
universe's keys that pass level 0 by mistake, level 2 one of the listed keys
that pass level 1, and so on until no mistake is left.  Its size follows the
number of listed keys, not that of the pages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklake.llm.words import lower_ascii
from tasklake.session import cut_lineage

#: Levels of fewer keys get more bits for each, which saves passes over what is left.
SMALL_LEVEL = 100_000

#: A cascade takes about three bytes for each listed key, so this bounds what is broadcast to 300 MB.
MOST_LISTED = 100_000_000


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, hashes: int, bits: int) -> np.ndarray:
    """Bit positions of keys at a level, one row for each key."""
    with np.errstate(over="ignore"):
        seed = np.uint64(0x9E3779B97F4A7C15) * np.uint64(2 * level + 1)
        steps = np.arange(1, hashes + 1, dtype=np.uint64)
        x = (h1.astype(np.uint64) ^ seed)[:, None] + (h2.astype(np.uint64) | np.uint64(1))[:, None] * steps
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


class Cascade:
    """Levels of Bloom filters; ``contains`` is exact for keys of the universe it was built over."""

    def __init__(self, levels: list[tuple[int, np.ndarray]] = ()):
        self.levels = list(levels)  # (number of hashes, 64-bit words)

    def passes(self, level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        hashes, words = self.levels[level]
        at = _positions(h1, h2, level, hashes, 64 * len(words))
        return ((words[at >> 6] >> (at & 63)) & 1).all(axis=1)

    def contains(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        depth = np.zeros(len(h1), dtype=np.int64)  # levels passed before the first that refuses
        left = np.arange(len(h1))
        for level in range(len(self.levels)):
            left = left[self.passes(level, h1[left], h2[left])]
            depth[left] += 1
        return depth % 2 == 1


def _add_level(cascade: Cascade, keys: DataFrame, n: int, false_rate: float) -> None:
    """Encode ``keys`` (h1, h2) as the next level; executors set the bits, the driver gets whole words."""
    level, hashes = len(cascade.levels), max(1, round(-math.log2(false_rate)))
    size = max(1, math.ceil(n * hashes / math.log(2) / 64))

    @F.pandas_udf("array<long>")
    def positions(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(list(_positions(h1.to_numpy(), h2.to_numpy(), level, hashes, 64 * size)))

    words = np.zeros(size, dtype=np.int64)
    at = keys.select(F.explode(positions("h1", "h2")).alias("at"))
    found = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toPandas()
    words[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    cascade.levels.append((hashes, words))


def _passes(spark: SparkSession, cascade: Cascade):
    """A function of two hash columns: does the key pass the cascade's last level?"""
    held, level = spark.sparkContext.broadcast(cascade), len(cascade.levels) - 1

    @F.pandas_udf("boolean")
    def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(held.value.passes(level, h1.to_numpy(), h2.to_numpy()))

    return passes


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade of the ``listed`` keys that answers exactly for every key of ``universe``.

    Both frames have one column ``key``; NULLs and repeats are ignored.
    """
    hashed = lambda frame: frame.where("key IS NOT NULL").select(
        "key", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")).distinct()
    inside = cut_lineage(hashed(listed))
    n = inside.count()
    if n > MOST_LISTED:
        raise ValueError(f"{n} listed keys are more than one cascade holds ({MOST_LISTED}); split the list")
    cascade = Cascade()
    if not n:
        return cascade
    outside = cut_lineage(hashed(universe).join(inside, "key", "left_anti"))
    encoded, others, m = inside, outside, outside.count()
    while n:
        rate = (0.5 if n > SMALL_LEVEL else 2**-10) if cascade.levels else min(0.5, n / (math.sqrt(2) * max(m, 1)))
        _add_level(cascade, encoded, n, rate)
        wrong = cut_lineage(others.where(_passes(others.sparkSession, cascade)("h1", "h2")))
        encoded, others, n = wrong, encoded, wrong.count()
    return cascade


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without a scheme."""
    given = F.coalesce(F.col(f"`{url}`"), F.lit(""))
    rest = F.when(F.instr(given, "://") > 0, F.substring(
        given, F.instr(given, "://") + 3, F.length(given))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _shapes(entries: DataFrame) -> list[tuple[int, int]]:
    """The number of host labels and the length of the path of listed keys, once each."""
    host = F.substring_index("entry", "/", 1)
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    return sorted(map(tuple, entries.select(labels, F.length("entry") - F.length(host)).distinct().collect()))


def _candidates(shapes: list[tuple[int, int]]) -> Column:
    """The keys that could be listed for a URL, most specific first.

    Listed keys have few shapes (number of host labels, length of the path),
    so a URL has one candidate for each shape, however long it is.  Keys with
    a path are rules and come before bare domains.
    """
    labels = F.length("host") - F.length(F.replace(F.col("host"), F.lit("."), F.lit(""))) + 1
    options = []
    for n, size in shapes:
        key = F.concat(F.substring_index("host", ".", -n), F.substring(F.col("path"), 1, size))
        fits = (labels >= n) & (F.length("path") >= size)
        options += [F.when(fits, F.struct(
            F.lit(size > 0).alias("is_rule"), F.length(key).alias("length"), key.alias("entry"),
            F.lit(verdict).alias("verdict"))) for verdict in ("allow", "block")]
    return F.sort_array(F.array_compact(F.array(*options)), asc=False)


def judge_urls(pages: DataFrame, entries: Mapping[str, str] | DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, ``rule``, ``listed_domain`` and ``verdict`` (allow or block) to every page.

    ``entries`` maps ``domain/path`` rules and bare domains to a verdict; long
    lists come as a frame with the columns ``entry`` and ``verdict``, where
    block wins if an entry has both.  An entry fits its domain and all
    subdomains, and paths that start with its own.  The longest fitting rule
    decides; without one, the longest listed domain; without either, the page
    is allowed.
    """
    spark = pages.sparkSession
    if not isinstance(entries, DataFrame):
        entries = spark.createDataFrame([*entries.items()], "entry string, verdict string")
    entries = cut_lineage(entries.where("entry IS NOT NULL").select("entry", "verdict"))
    shapes = _shapes(entries)
    if not shapes:
        none = F.lit(None).cast("string")
        return with_host_and_path(pages, url).withColumns(
            {"rule": none, "listed_domain": none, "verdict": F.lit("allow")})
    # Longer than, and so different from, every column of the pages.
    candidates, at = (max(pages.columns, key=len) + end for end in ("_candidates", "_at"))
    out = with_host_and_path(pages, url).withColumn(candidates, _candidates(shapes))
    key = lambda c: F.concat(c["verdict"], F.lit(" "), c["entry"])
    universe = out.select("host", "path").distinct().select(
        F.explode(_candidates(shapes)).alias("c")).select(key(F.col("c")).alias("key"))
    listed = entries.select(F.concat("verdict", F.lit(" "), "entry").alias("key"))
    held = spark.sparkContext.broadcast(build_cascade(listed, universe))

    @F.pandas_udf("int")
    def first_listed(h1: pd.Series, h2: pd.Series) -> pd.Series:
        """Position of the first candidate in the cascade, -1 if there is none."""
        sizes = h1.str.len().to_numpy()
        found = np.full(len(h1), -1, dtype=np.int32)
        if sizes.sum():
            hit = np.flatnonzero(held.value.contains(np.concatenate(list(h1)), np.concatenate(list(h2))))
            row = np.repeat(np.arange(len(h1)), sizes)[hit]
            rows, first = np.unique(row, return_index=True)
            found[rows] = hit[first] - (np.cumsum(sizes) - sizes)[rows]
        return pd.Series(found)

    hashes = lambda *salt: F.transform(F.col(f"`{candidates}`"), lambda c: F.xxhash64(*salt, key(c)))
    out = out.withColumn(at, first_listed(hashes(), hashes(F.lit("second"))))
    chosen = F.get(F.col(f"`{candidates}`"), F.when(F.col(f"`{at}`") >= 0, F.col(f"`{at}`")))
    return out.withColumns({
        "rule": F.when(chosen["is_rule"], chosen["entry"]),
        "listed_domain": F.when(~chosen["is_rule"], chosen["entry"]),
        "verdict": F.coalesce(chosen["verdict"], F.lit("allow"))}).drop(candidates, at)
