"""Balanced shards that keep equal texts together, by minimax contiguous partition."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasklake.session import cut_lineage

#: Groups are ordered by hash and summed into ranges that share this many leading bits; a range where a
#: cut may fall is split by as many bits more.
RANGE_BITS = 12

#: Rows of one range are numbered in this many slices, so a group holding a third of all rows is spread.
SLICES = 64


def _ends(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.asarray(sizes, dtype=np.int64))])


def _fill(ends: np.ndarray, start: int, capacity: int) -> int:
    """Where a shard ends that starts at ``start`` and takes all that fits."""
    return int(np.searchsorted(ends, ends[start] + capacity, side="right")) - 1


def _stops(ends: np.ndarray, start: int, capacity: int, shards: int) -> list[int]:
    """The ends of shards filled greedily from ``start``, until all is placed or no shard is left."""
    stops = []
    while len(stops) < shards and ends[start] < ends[-1]:
        start = _fill(ends, start, capacity)
        stops.append(start)
    return stops


def _fits(ends: np.ndarray, start: int, capacity: int, shards: int) -> bool:
    return ends[[start, *_stops(ends, start, capacity, shards)][-1]] == ends[-1]


def smallest_capacity(sizes, shards: int) -> int:
    """The smallest largest shard, by binary search; each guess is checked by filling shards greedily in order."""
    ends = _ends(sizes)
    low, high = max([-(-int(ends[-1]) // shards), *map(int, sizes)]), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, middle, shards) else (middle + 1, high)
    return low


def cut_evenly(sizes, shards: int) -> list[int]:
    """Starts of shards 1, 2, ... so that the largest shard is as small as possible.

    Among the cuts that keep the smallest capacity, each shard takes about an
    even part of what is left, so one large group does not leave other shards
    empty.
    """
    ends, capacity = _ends(sizes), smallest_capacity(sizes, shards)
    cuts = [0]
    for left in range(shards - 1, 0, -1):
        start, most = cuts[-1], _fill(ends, cuts[-1], capacity)
        goal = ends[start] + (ends[-1] - ends[start]) / (left + 1)
        near = int(np.searchsorted(ends, goal))
        options = sorted((x for x in (near - 1, near) if start <= x <= most), key=lambda x: abs(ends[x] - goal))
        cuts.append(next((x for x in options if _fits(ends, x, capacity, left)), most))
    return cuts[1:]


def _ranges(groups: DataFrame, shift: int) -> list[tuple[int, int, int, int]]:
    """(first hash, shift, bytes, groups) of each range of hashes that agree in all but the last ``shift`` bits."""
    found = groups.groupBy(F.shiftright("group", shift).alias("range")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
    return [(r["range"] << shift, shift, r["bytes"], r["n"]) for r in found.collect()]


def find_cuts(groups: DataFrame, shards: int, bits: int = RANGE_BITS) -> list[int]:
    """Hashes at which the shards after the first start; ``groups`` has one row (group, bytes) for each hash.

    Only sums of ranges reach the driver.  If shards one byte smaller than
    the capacity found end inside ranges of several groups, these ranges are
    split and the search runs again.  Once they end between groups, no smaller
    capacity exists.
    """
    ranges = sorted(_ranges(groups, 64 - bits))
    while True:
        sizes = [r[2] for r in ranges]
        stops = _stops(_ends(sizes), 0, smallest_capacity(sizes, shards) - 1, shards) if ranges else []
        wide = {ranges[i] for i in stops if i < len(ranges) and ranges[i][3] > 1}
        if not wide:
            starts = [r[0] for r in ranges]
            return [starts[c] for c in cut_evenly(sizes, shards) if c < len(starts)]
        ranges = [r for r in ranges if r not in wide]
        for shift in {r[1] for r in wide}:
            inside = reduce(or_, (F.shiftright("group", shift) == r[0] >> shift for r in wide if r[1] == shift))
            ranges += _ranges(groups.where(inside), max(shift - bits, 0))
        ranges.sort()


def assign_shards(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row in a shard of near-equal bytes; rows with equal texts share a shard.

    Returns the key, ``size`` (UTF-8 bytes plus one; a NULL text has no
    bytes), ``text_crc32``, ``shard`` and ``slot``, which numbers the rows of
    each shard from 0 without gaps.  Rows with equal or NULL keys get their
    own slots.  A group larger than an even share makes its shard larger.  An
    empty table gives no rows.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(
        F.col(f"`{key}`").alias("key"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(body).alias("group"))
    cuts = find_cuts(cut_lineage(rows.groupBy("group").agg(F.sum("size").alias("bytes"))), shards)
    rows = rows.withColumns({
        "shard": reduce(add, ((F.col("group") >= c).cast("int") for c in cuts), F.lit(0)),
        "range": F.shiftright("group", 64 - RANGE_BITS),
        "slice": F.pmod(F.xxhash64("key"), F.lit(SLICES)).cast("int")}).drop("group")
    cell = ["shard", "range", "slice"]
    before = Window.partitionBy("shard").orderBy("range", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(cell).agg(F.count("*").alias("n")).select(
        *cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(cell).orderBy("key", "size", "text_crc32")
    numbered = rows.withColumn("nth", F.row_number().over(inside) - 1)
    return numbered.join(starts, cell).select(
        F.col("key").alias(key), "size", "text_crc32", "shard",
        (F.col("start") + F.col("nth")).cast("long").alias("slot"))
