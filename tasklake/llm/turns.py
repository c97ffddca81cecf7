"""Repairs the turn order of conversations with the cheapest edits.

A sound conversation may open with a system turn and then alternates user and
assistant turns, ending with an assistant.  The possible edits form a lattice:
a node is a place between two turns and the role that came last.  Two searches
walk it, one from each end, and meet where the cheapest edits cross.

Spark sorts all turns and cuts them into pieces of bounded length, which are
searched side by side for every role that may come before and after them.
The cheapest chain of these answers then repairs the whole conversation, so a
conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tasklake.session import cut_lineage

#: Turns searched at once, unless stated otherwise.
PIECE_TURNS = 256

#: Initial of the last role ('' before the first) and the role that must follow; only the first turn can be 's'.
FOLLOWING = {"": "user", "s": "user", "a": "user", "u": "assistant"}

REROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5

_BLANKS = " \t\n\x0b\x0c\r"

_PIECE = """conv_id long, part int, piece long, turns array<struct<role: string, text: string>>, blank long,
    duplicate long, truncated long, illegal long, first string, last string,
    ways array<struct<before: string, after: string, cost: long, audit: string>>"""


def _fault(text: str, seen: bool) -> str:
    end = text.rstrip(_BLANKS)[-1:]
    return "blank" if not end else "duplicate" if seen else "" if end in ".!?" else "truncated"


def _edits(role: str, fault: str) -> list[tuple[str, int, str, str]]:
    """What can be done with a turn: (last role before, cost, letter, last role after)."""
    found = [(last, DELETE, "D", last) for last in FOLLOWING]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        found += [(last, REROLE + extra, "R", due[0]) for last, due in FOLLOWING.items()]
        found += [(last, extra, "K", role[0]) for last, due in FOLLOWING.items()
                  if role[:1] == due[0] or (last, role[:1]) == ("", "s")]
    return found


_INSERTS = [(last, INSERT, "I", due[0]) for last, due in FOLLOWING.items()]


def cheapest_edits(steps: list[list[tuple]], before: str, after: str) -> tuple[int, str] | None:
    """The least cost, and the least audit of that cost, that leads from ``before`` over all steps to ``after``.

    Nodes are (steps taken, last role).  Each side settles nodes by cost, and
    nodes of equal cost in the order of their steps, so the first audit found
    for a node is its least.  The searches go on while edits of equal cost can
    still cross.
    """
    heaps = [(0, 0, "", (0, before))], [(0, 0, "", (len(steps), after))]
    settled, reached, best = ({}, {}), [0, 0], (inf, "")
    while any(heaps) and sum(reached) <= best[0]:
        side = int(not heaps[0] or bool(heaps[1]) and len(settled[1]) < len(settled[0]))
        cost, moved, audit, node = heappop(heaps[side])
        reached[side] = cost
        if node in settled[side]:
            continue
        settled[side][node] = cost, audit
        place, role = node
        ahead = steps[place - side] if 0 <= place - side < len(steps) else []
        moves = [(0, "", 0, role)]
        for edits, step in ((ahead, 1), (_INSERTS, 0)):
            moves += [(e[1], e[2], step, e[0 if side else 3]) for e in edits if e[3 if side else 0] == role]
        for price, letter, step, other in moves:
            there = (place - step if side else place + step, other)
            total, path = cost + price, letter + audit if side else audit + letter
            if there in settled[1 - side]:
                rest, end = settled[1 - side][there]
                best = min(best, (total + rest, end + path if side else path + end))
            if there not in settled[side]:
                heappush(heaps[side], (total, moved + step, path, there))
    return None if best[0] == inf else best


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 500)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def _pieces(rows: Iterator[tuple], longest: int) -> Iterator[dict]:
    """Pieces of the sorted turns (part, conv_id, role, text, seen, copies) of one partition."""
    for number, (conv_id, turns) in enumerate(groupby(rows, key=lambda r: r[1])):
        each = ((part, role, text, seen or copy > 0) for part, _, role, text, seen, n in turns for copy in range(n))
        piece = 0
        while some := list(islice(each, longest)):
            faults = [_fault(text, seen) for _, _, text, seen in some]
            steps = [_edits(role, fault) for (_, role, _, _), fault in zip(some, faults, strict=True)]
            initials = [role[:1] for _, role, _, _ in some]
            # The first conversation of a partition may have begun in the one before.
            starts = [""] if number and not piece else FOLLOWING
            ways = [(b, a, cheapest_edits(steps, b, a)) for b in starts for a in FOLLOWING]
            yield {
                "conv_id": conv_id, "part": some[0][0], "piece": piece,
                "turns": [{"role": role, "text": text} for _, role, text, _ in some],
                **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(initials, initials[1:], strict=False)),
                "first": initials[0], "last": initials[-1],
                "ways": [{"before": b, "after": a, "cost": w[0], "audit": w[1]} for b, a, w in ways if w]}
            piece += 1


def _chains(rows: Iterator[tuple]) -> Iterator[dict]:
    """The cheapest way through each piece (conv_id, part, piece, first, last, ways) of every conversation."""
    for conv_id, pieces in groupby(rows, key=lambda r: r[0]):
        chains, seen, end = {"": (0, "", ())}, [], None
        for _, part, piece, first, last, ways in pieces:
            longer = {}
            for way in ways:
                if way["before"] in chains:
                    cost, audit, path = chains[way["before"]]
                    new = (cost + way["cost"], audit + way["audit"], (path, way))
                    if way["after"] not in longer or new[:2] < longer[way["after"]][:2]:
                        longer[way["after"]] = new
            chains = longer
            seen.append((part, piece, int(end is not None and end + first not in ("su", "ua", "au"))))
            end = last
        path = min((chains[role] for role in ("", "a") if role in chains), key=lambda c: c[:2])[2]
        for part, piece, illegal in reversed(seen):
            path, way = path
            yield {"conv_id": conv_id, "part": part, "piece": piece, "between": illegal,
                   **{k: way[k] for k in ("before", "cost", "audit")}}


def _repaired(turns: list[dict], before: str, audit: str) -> list[dict]:
    """The turns after the edits in ``audit``."""
    found, given, last = [], iter(turns), before
    for letter in audit:
        turn = {"role": "", "text": ""} if letter == "I" else next(given)
        if letter != "D":
            found.append(turn if letter == "K" else {"role": FOLLOWING[last], "text": turn["text"]})
            last = found[-1]["role"][0]
    return found


def repair(conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repaired pieces of conversations, in order of ``part`` and ``piece``.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored.  Turns without a number come first, and turns of one number go by
    role and text.  NULL as role or text counts as ''.  Each piece has its
    ``repaired`` turns (role, text), the ``cost`` and ``audit`` (K keep,
    R change the role, D delete, I insert an empty turn) of its edits, and how
    many turns were ``blank``, ``duplicate`` (said before with the same role)
    or ``truncated`` (no sentence end), and how many ``illegal`` neighbours
    it had.  Of equally cheap repairs the least audit is taken.
    """
    spark = conversations.sparkSession
    said = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    distinct = said.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    first = said.groupBy(*[F.col(c).alias(f"{c}_1") for c in ("conv_id", "role", "text")]).agg(
        F.min(F.struct("turn")).alias("first"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_1")) for c in ("conv_id", "role", "text")]
    marked = distinct.join(first, same).select(
        "conv_id", "turn", "role", "text", (F.struct("turn") > F.col("first")).alias("seen"), "copies")
    order = ("conv_id", "turn", "role", "text")
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", "role", "text", "seen", "copies")

    schema = to_arrow_schema(spark.createDataFrame([], _PIECE).schema)
    pieces = cut_lineage(ordered.mapInArrow(lambda b: _batches(_pieces(_rows(b), piece_turns), schema), _PIECE))
    key = "conv_id long, part int, piece long"
    chosen = f"{key}, between long, before string, cost long, audit string"
    chosen_schema = to_arrow_schema(spark.createDataFrame([], chosen).schema)
    ways = pieces.select("conv_id", "part", "piece", "first", "last", "ways")
    chains = ways.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        lambda b: _batches(_chains(_rows(b)), chosen_schema), chosen)

    mend = F.udf(_repaired, "array<struct<role: string, text: string>>", useArrow=True)
    renamed = chains.select(*[F.col(c).alias(f"{c}_1") for c in ("conv_id", "part", "piece")],
                            "between", "before", "cost", "audit")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_1")) for c in ("conv_id", "part", "piece")]
    return pieces.join(renamed, same).select(
        "conv_id", "part", "piece", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("between")).alias("illegal"),
        "cost", "audit", mend("turns", "before", "audit").alias("repaired"))


def _digests(rows: Iterator[tuple]) -> Iterator[dict]:
    """One row for the sorted pieces of each conversation; no more than one piece of text is held."""
    names = ("blank", "duplicate", "truncated", "illegal", "cost")
    for conv_id, pieces in groupby(rows, key=lambda r: r[0]):
        sums, audits, digest, joint = dict.fromkeys(names, 0), [], hashlib.sha256(), ""
        for _, _, _, *numbers, audit, repaired in pieces:
            sums = {k: sums[k] + n for k, n in zip(names, numbers, strict=True)}
            audits.append(audit)
            for turn in repaired:
                digest.update(f"{joint}{turn['role']}:{turn['text']}".encode())
                joint = "\n"
        yield {"conv_id": conv_id, **sums, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def summarize(repaired: DataFrame) -> DataFrame:
    """One row per conversation: sums over its pieces, the whole audit and a digest of the repaired turns."""
    kind = """conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
        repaired_sha256 string"""
    schema = to_arrow_schema(repaired.sparkSession.createDataFrame([], kind).schema)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece").mapInArrow(
        lambda b: _batches(_digests(_rows(b)), schema), kind)


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """(conv_id, gaps): turn numbers missing between the first and the last of each conversation."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return conversations.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
