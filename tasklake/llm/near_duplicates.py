"""Exact Jaccard join of documents on word shingles, and the groups that its links form.

Documents are points of a metric space (Jaccard distance between their
shingle sets).  Whole documents make poor pivots there, because nearly all
pairs are at distance one.  Single shingles serve instead: a document belongs
to the regions of those of its shingles that any close document must share
with it, rarest first.  In each region the documents are first compared with
one pivot document; what links to the same pivot needs no comparison among
itself.  Only documents of different groups that share a region, and whose
sizes and positions leave a link possible, are then compared with each other.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasklake.llm.shingles import from_shingles, lists
from tasklake.llm.words import computed_once, join_small
from tasklake.session import cut_lineage

#: Two documents link when this percentage of their united shingles is shared.
PERCENT = 75

#: Rounds in which each document is compared with one pivot, before all open pairs are compared.
PIVOT_ROUNDS = 1

#: Shingles are counted in this many bins; a shingle that fills its bin well above the others counts as frequent.
FREQUENCY_BINS = 1 << 16


def _points(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size, name (a hash of all shingles) and frequency bins of each set."""
    names = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
    return [pa.array([len(s) for s in sets], pa.int32()), pa.array(names, pa.int64()), _short_codes(sets)[0]]


def _short_codes(sets: list[np.ndarray]) -> list[pa.Array]:
    """The first 16 bits of every shingle."""
    return [lists([(s >> np.uint64(48)).astype(np.uint16).view(np.int16) for s in sets], pa.int16())]


def _whole_codes(sets: list[np.ndarray]) -> list[pa.Array]:
    return [lists([s.view(np.int64) for s in sets], pa.int64())]


def _frequency_levels(binned: DataFrame) -> np.ndarray:
    """For each bin 0, or the doublings by which its count exceeds chance.

    ``bins`` holds the first 16 bits of every shingle of a document.  The
    order of shingles affects only how many documents share a region, never
    which links are found, so counts by bin are enough.
    """
    counts = np.zeros(FREQUENCY_BINS)
    found = binned.select(F.explode("bins").alias("bin")).groupBy("bin").count()
    for row in found.collect():  # at most FREQUENCY_BINS rows
        counts[row["bin"] % FREQUENCY_BINS] = row["count"]
    usual = np.median(counts)
    excess = np.maximum(counts - usual - 6 * np.sqrt(usual + 1), 0)
    return np.minimum(np.ceil(np.log2(excess + 1)), 31).astype(np.uint64)


def _regions(levels: np.ndarray):
    """A function for the regions of each set: those of its shingles that any linked set must meet, frequent ones last."""
    def make(sets: list[np.ndarray]) -> list[pa.Array]:
        found = []
        for s in sets:
            codes = np.sort((levels[s >> np.uint64(48)] << np.uint64(58)) + (s >> np.uint64(6)))
            found.append(codes[:len(s) + (-len(s) * PERCENT) // 100 + 1].view(np.int64))
        return [lists(found, pa.int64())]
    return make


def components(edges: DataFrame) -> DataFrame:
    """(node, root) of every node in ``edges`` (a, b): its smallest reachable node.

    Alternates two steps that hang neighbours on the smallest one, until
    every component is a star around its root.
    """
    edges = cut_lineage(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = cut_lineage(small.select("a", F.col("m").alias("b")).union(
            small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        state = now


def _linked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that truly link, by exact intersection.

    Sets are first compared by 16 bits of each shingle, which can only
    overstate what they share; whole shingles move for the few pairs left.
    """
    near = cut_lineage(_compared(pairs, docs, sets, "array<short>", _short_codes))
    return _compared(near, docs, sets, "array<long>", _whole_codes)


def _compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, kind: str, codes) -> DataFrame:
    """The pairs whose sets can share enough, as far as the ``codes`` of their shingles tell.

    Texts are picked where they lie and become shingles there, so that each
    pair moves one set, and each distinct ``b`` another.
    """
    def coded(ends: DataFrame, name: str) -> DataFrame:
        texts = join_small(docs.select("row", "text"), cut_lineage(ends), "row").drop("row")
        return from_shingles(texts, f"{name} {kind}", codes)

    of_a = pairs.join(sets.select(F.col("set").alias("a"), "row"), "a")
    of_b = pairs.select("b").distinct().join(sets.select(F.col("set").alias("b"), "row"), "b")
    both = coded(of_a, "of_a").join(coded(of_b, "of_b"), "b")
    # Shingles of one set with equal codes count each, so nothing that is shared goes uncounted.
    merged = F.size("of_a") - F.size(F.array_distinct("of_a"))
    return both.withColumn("shared", computed_once(F.size(F.array_intersect("of_a", "of_b")) + merged)).where(
        (100 + PERCENT) * F.col("shared") >= PERCENT * (F.size("of_a") + F.size("of_b"))).select("a", "b")


def _possible(n: str, m: str, i: str, j: str) -> Column:
    """Can sets of sizes n and m link if their first common shingle has the positions i and j?"""
    n, m, i, j = map(F.col, (n, m, i, j))
    return (100 + PERCENT) * F.least(n - i, m - j) >= PERCENT * (n + m)


def _worth_comparing(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs (a, b) that share enough regions to link.

    What two sets share lies in regions of both, or among the later shingles
    of the one whose regions end first.
    """
    ends = [members.select(*[F.col(c).alias(f"{c}_{end}") for c in members.columns]) for end in "ab"]
    both = pairs.join(ends[0], F.col("a") == F.col("set_a")).join(ends[1], F.col("b") == F.col("set_b"))
    later = F.greatest(*[F.ceil(F.col(n) * PERCENT / 100) - 1 for n in ("n_a", "n_b")])
    most = F.size(F.array_intersect("regions_a", "regions_b")) + later
    return both.where((100 + PERCENT) * most >= PERCENT * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _open_regions(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of regions that still hold documents of different groups, with their ``root``."""
    grouped = join_small(shared, roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    mixed = grouped.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return cut_lineage(grouped.join(mixed.select("region"), "region"))


def _row_hash() -> Column:
    """Names a document by id and text, since ids can clash."""
    return F.xxhash64("doc_id", "text").alias("row")


def _grouped(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its row hash, ``n`` shingles, the ``root`` of its group and ``component_id``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", _row_hash())
    # Equal sets are one point: everything below works on distinct sets, named by a hash of their shingles.
    base = from_shingles(docs, "n int, set long, bins array<short>", _points).persist()
    levels = _frequency_levels(base)
    known = cut_lineage(base.drop("bins"))
    base.unpersist()
    sets = cut_lineage(known.where("n > 0").groupBy("set").agg(F.min("row").alias("row"), F.first("n").alias("n")))
    single = join_small(docs, sets, "row").select("set", "n", "text")
    entries = from_shingles(single, "regions array<long>", _regions(levels)).select(
        "set", "n", F.posexplode("regions").alias("at", "region"))
    region = Window.partitionBy("region")
    shared = cut_lineage(entries.withColumns({"low": F.min("set").over(region), "high": F.max("set").over(region)})
                         .where("low <> high").drop("low", "high"))
    # An original shares more of its shingles than its edited copies do, which makes it the better pivot.
    central = shared.groupBy("set").agg((F.count("*") / F.first("n")).alias("centrality"))
    shared = cut_lineage(join_small(shared, cut_lineage(central), "set"))

    members = cut_lineage(shared.groupBy("set").agg(F.first("n").alias("n"), F.collect_list("region").alias("regions")))

    links = tested = spark.createDataFrame([], "a long, b long")
    roots = spark.createDataFrame([], "set long, root long")
    for number in range(PIVOT_ROUNDS):
        order = F.col("centrality") if number == 0 else F.xxhash64("set", F.lit(number)).cast("double")
        open_ = _open_regions(shared, roots)
        pivots = open_.groupBy("region").agg(F.max(F.struct(order.alias("by"), "set", "root")).alias("pivot"))
        votes = open_.join(pivots, "region").where("root <> pivot.root").groupBy(
            F.col("set").alias("a"), F.col("pivot.set").alias("b")).count()
        best = votes.join(tested, ["a", "b"], "left_anti").groupBy("a").agg(F.max_by("b", "count").alias("b"))
        pairs = cut_lineage(_worth_comparing(best, members))
        tested = tested.union(pairs)
        links = cut_lineage(links.union(_linked(pairs, docs, sets)))
        roots = cut_lineage(components(links).withColumnRenamed("node", "set"))

    open_ = _open_regions(shared, roots).drop("centrality")
    other = open_.select("region", *[F.col(c).alias(f"{c}_2") for c in ("set", "n", "at", "root")])
    rest = open_.join(other, "region").where(
        (F.col("set") < F.col("set_2")) & (F.col("root") != F.col("root_2")) & _possible("n", "n_2", "at", "at_2"))
    pairs = rest.select(F.col("set").alias("a"), F.col("set_2").alias("b")).distinct()
    pairs = cut_lineage(_worth_comparing(pairs, members))
    # What is linked already hangs on its root, so only new links can lengthen a path.
    links = roots.select(F.col("set").alias("a"), F.col("root").alias("b")).union(_linked(pairs, docs, sets))
    roots = components(links).withColumnRenamed("node", "set")

    placed = join_small(known, cut_lineage(roots), "set", "left").withColumn("root", F.coalesce("root", "set"))
    # A document that is alone names itself, so only the names of real groups are joined.
    names = cut_lineage(placed.where("n > 0").groupBy("root").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    named = join_small(placed, names, "root", "left")
    grouped = (F.col("n") > 0) & F.col("first_id").isNotNull()
    return named.select("doc_id", "row", "n", "root",
                        F.when(grouped, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``n_shingles`` and ``component_id``, the smallest linked doc_id.

    ``docs`` has doc_id and text; other columns are ignored.  Texts under
    five words are one shingle.  Texts without words link with nothing and
    keep their own id.  Repeated rows stay, and rows without an id take part
    but name no component.
    """
    return _grouped(docs).select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id; columns stay as they are.

    Rows of a group that share that id are reduced to one, and documents
    without an id are kept.  Different texts with one id are judged apart.
    """
    alone = F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("row"))
    groups = cut_lineage(_grouped(docs).where("doc_id IS NOT NULL").select(
        "row", alone.alias("group"), (F.col("doc_id") == F.col("component_id")).alias("is_first")))
    firsts = groups.where("is_first")
    several = cut_lineage(firsts.groupBy("group").agg(F.min("row").alias("kept"), F.count("*").alias("n")).where("n > 1"))
    others = join_small(firsts, several, "group").where("row <> kept").select("row")
    extra = cut_lineage(groups.where("NOT is_first").select("row").union(others).distinct())
    repeated = cut_lineage(several.select(F.col("kept").alias("row")))
    named = docs.select(F.when(F.col("doc_id").isNotNull(), _row_hash()).alias("row"), F.struct("*").alias("doc"))
    rest = join_small(named, extra, "row", "left_anti")
    once = join_small(rest, repeated, "row", "left_anti")
    return once.unionByName(join_small(rest, repeated, "row", "left_semi").dropDuplicates(["row"])).select("doc.*")
