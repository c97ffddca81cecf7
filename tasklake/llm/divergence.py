"""How far the sources of each language differ in their words.

Every task folds whole documents into stripes: for each term of a language
the number of its documents and its occurrences by source.  Stripes leave the
task when they grow large, and Spark merges them by term.  The merged stripes
of a block of terms then give the divergences directly, as exact integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklake.llm.words import join_small
from tasklake.session import cut_lineage

#: A term counts if at least this many documents of its language have it.
LEAST_DOCUMENTS = 30

#: Added to every count, so that rare terms weigh little.
SMOOTHING = 5

#: Terms listed for each source.
TERMS_LISTED = 50

#: A task passes its stripes on when they hold this many counts.
COUNTS_HELD = 500_000

#: Terms whose counts are compared at once.
TERMS_AT_A_TIME = 256

#: Letters stay, A-Z as a-z; every other ASCII character separates terms.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

_STRIPES = pa.schema({
    "lang": pa.string(), "term": pa.string(), "docs": pa.int64(),
    "counts": pa.list_(pa.struct({"source": pa.string(), "n": pa.int64()}))})


def _stripe_rows(stripes: dict) -> Iterator[pa.RecordBatch]:
    rows = [{"lang": lang, "term": term.decode(), "docs": docs, "counts": [{"source": s, "n": n} for s, n in by.items()]}
            for (lang, term), (docs, by) in stripes.items()]
    for first in range(0, len(rows), 20_000):
        yield pa.RecordBatch.from_pylist(rows[first:first + 20_000], schema=_STRIPES)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents in one partition."""
    stripes, held = {}, 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for term, n in Counter(text.encode().translate(_TERM_BYTES).split()).items():
                stripe = stripes.setdefault((lang, term), [0, {}])
                stripe[0] += 1
                held += source not in stripe[1]
                stripe[1][source] = stripe[1].get(source, 0) + n
            if held >= COUNTS_HELD:
                yield from _stripe_rows(stripes)
                stripes, held = {}, 0
    yield from _stripe_rows(stripes)


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(10**9 * part / whole) for part <= whole < 9 * 10**15, in steps that fit 64 bits."""
    found = np.zeros(np.broadcast(part, whole).shape, dtype=np.int64)
    for _ in range(3):
        part = part * 1000
        found = found * 1000 + part // whole
        part = part % whole
    return found


def _compare(counts: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Divergences that the terms in ``counts`` add to each pair of sources, and those of single terms."""
    groups = groups.sort_values("source", ignore_index=True)
    lang, sources = groups["lang"][0], groups["source"].to_numpy(dtype=object)
    kept = int(groups["kept"][0])
    terms, names = pd.factorize(counts["term"])
    found = np.zeros((len(names), len(sources)), dtype=np.int64)
    found[terms, pd.Index(sources).get_indexer(counts["source"])] = counts["n"]
    totals = groups["total"].to_numpy(dtype=np.int64)
    share = billionths(found + SMOOTHING, totals + SMOOTHING * kept)
    common = billionths(found.sum(axis=1) + SMOOTHING, totals.sum() + SMOOTHING * kept)

    term, source = np.nonzero((found > 0) & (share > common[:, None]))
    frames = [pd.DataFrame({"source": sources[source], "part": "term", "item": np.asarray(names, dtype=object)[term],
                            "value": share[term, source] - common[term]})]
    for i, name in enumerate(sources):
        apart = np.abs(share - share[:, [i]]).sum(axis=0)
        others = np.arange(len(sources)) != i
        frames.append(pd.DataFrame({"source": name, "part": "pair", "item": sources[others], "value": apart[others]}))
    return pd.concat(frames).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def source_divergence(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) on how each source differs within its language.

    ``docs`` has text, lang and source; NULL counts as ''.  Part ``pair``
    lists every other source of the language with the summed difference of
    all term shares, part ``term`` the terms that the source uses most beyond
    the language's share.  Shares are in billionths and smoothed.  Rank 1 has
    the largest value; ties go by item.  A source without terms is compared
    like any other.  A language without common terms has distances of 0.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    stripes = docs.mapInArrow(_fold, "lang string, term string, docs long, counts array<struct<source: string, n: long>>")
    by_term = Window.partitionBy("lang", "term")
    counts = cut_lineage(
        stripes.withColumn("docs", F.sum("docs").over(by_term)).where(F.col("docs") >= LEAST_DOCUMENTS)
        .select("lang", "term", F.inline("counts")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n")))

    kept = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                         .join(kept, "lang", "left").fillna(0, ["total", "kept"])
                         .withColumn("blocks", F.floor(F.col("kept") / TERMS_AT_A_TIME) + 1))
    blocks = groups.select("lang", "blocks").distinct()
    placed = join_small(counts, cut_lineage(blocks), "lang").withColumn(
        "block", F.expr("pmod(xxhash64(term), blocks)")).drop("blocks")
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    compared = cut_lineage(placed.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInPandas(
        _compare, "lang string, source string, part string, item string, value long"))

    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    terms = compared.where("part = 'term'").select("*", rank).where(F.col("rank") <= TERMS_LISTED)
    return pairs.select("*", rank).unionByName(terms)
