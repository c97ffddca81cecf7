"""Applying keyed updates in request order, one ordered pass per group of requests.

Some calls change values that must stay unique (a username, a tag name per
owner, a reminder slot).  Applied one at a time, a request's outcome depends
on the requests before it that touch the same row or the same key value.

Requests that share a row or a key, directly or over others, form a group;
different groups cannot affect each other.  Spark finds the groups, brings
each one together in ``seq`` order behind the rows that hold its keys, and a
fold decides its requests one by one.  Thousands of changes of one row are one
group and one pass.  The fold streams: a task holds the current values and
keys of one group, never its requests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tasklake.operators.groups import components
from tasklake.session import cut_lineage

Key = tuple[str, ...]


def _nodes(keys: list[Key]) -> Column:
    """One text per key whose values are all present."""
    texts = []
    for number, key in enumerate(keys):
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        texts.append(F.when(present, F.concat_ws("\u0001", F.lit(f"k{number}"), *[F.col(c).cast("string") for c in key])))
    return F.array_compact(F.array(*texts))


def _row() -> Column:
    return F.concat(F.lit("row\u0001"), "eid")


def _fold(rows: Iterator[tuple], values: list[str], keys: list[Key], limits: dict[str, int]) -> Iterator[tuple]:
    """Decide the requests among ``rows`` (root, seq, eid, received_at, *values); rows without seq are stored ones."""
    places = [[values.index(c) for c in key] for key in keys]

    def keys_of(row):
        found = [(number, *[row[i] for i in key]) for number, key in enumerate(places)]
        return [key for key in found if None not in key]

    for _, items in groupby(rows, key=lambda r: r[0]):
        current, holders = {}, defaultdict(set)
        for _, seq, eid, received_at, *given in items:
            old = current.get(eid, [None] * len(values))
            new = [o if g is None else g for o, g in zip(old, given, strict=True)]
            if seq is not None:
                outcome = "ok"
                if any(holders[key] - {eid} for key in keys_of(new)):
                    outcome = "conflict"
                elif any(len(new[values.index(c)] or "") > most for c, most in limits.items()):
                    outcome = "invalid"
                yield seq, eid, outcome, received_at, *new
                if outcome != "ok":
                    continue
            for key in keys_of(old):
                holders[key].discard(eid)
            for key in keys_of(new):
                holders[key].add(eid)
            current[eid] = new


def resolve_in_order(requests: DataFrame, stored: DataFrame, values: list[str], keys: list[Key],
                     meet: list[Key] | None = None, limits: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide ``requests`` in ``seq`` order against unique keys.

    ``requests``: seq, eid (the row to change or create), received_at and the
    new ``values``, where NULL keeps the old value.
    ``stored``: eid and values of the rows that are changed or may hold a key.
    ``keys``: values that must be unique together; NULL is never taken.
    ``meet``: values that rows with one key always share, if the requests do
    not name whole keys; by default the keys themselves.
    ``limits``: greatest lengths; a longer result is ``invalid``, which is
    checked after the keys.

    Returns (decisions, changed rows): decisions hold seq, eid, outcome
    (``ok``, ``conflict`` or ``invalid``) and the values after the request;
    changed rows hold eid, their last values and ``changed_at``, the arrival
    of the last ok request.
    """
    spark = requests.sparkSession
    requests = cut_lineage(requests.select("seq", "eid", "received_at", *values))
    of_row = _nodes(meet or keys)
    targets = stored.join(requests.select("eid").distinct(), "eid", "left_semi")
    links = requests.select("eid", *values).unionByName(targets.select("eid", *values)).select(
        _row().alias("a"), F.explode(of_row).alias("b"))
    groups = cut_lineage(components(links))

    # A stored row counts wherever it holds a key, and a row to change also in the group of its requests.
    places = stored.select("eid", *values, F.explode(F.array_append(of_row, _row())).alias("node"))
    held = places.join(groups, "node").select("root", "eid", *values).distinct()
    lone = targets.select(_row().alias("node"), "eid", *values).join(groups, "node", "left_anti").withColumnRenamed("node", "root")
    asked = requests.withColumn("node", _row()).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rows = held.unionByName(lone).unionByName(asked.drop("node"), allowMissingColumns=True)

    schema = requests.select("seq", "eid", F.lit("").alias("outcome"), "received_at", *values).schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        decided = _fold(given, values, keys, limits or {})
        while some := list(islice(decided, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), arrow, strict=True)], schema=arrow)

    ordered = rows.select("root", "seq", "eid", "received_at", *values).repartition("root").sortWithinPartitions(
        "root", F.col("seq").asc_nulls_first())
    decided = cut_lineage(ordered.mapInArrow(run, schema))
    last = F.max_by(F.struct(*values, F.col("received_at").alias("changed_at")), "seq").alias("last")
    changed = decided.where("outcome = 'ok'").groupBy("eid").agg(last).select("eid", "last.*")
    return decided.drop("received_at"), changed


def first_wins(eligible: DataFrame, key_cols: list[str]) -> DataFrame:
    """``eligible`` with ``first``: whether the row has the lowest seq of its key.

    The minimum is a grouped aggregation (partial aggregation before the
    shuffle, so a hot key costs one row per map task), joined back on the key.
    """
    firsts = eligible.groupBy(*key_cols).agg(F.min("seq").alias("_first_seq"))
    return (eligible.join(firsts, key_cols, "left")
            .withColumn("first", F.col("seq") == F.col("_first_seq")).drop("_first_seq"))
