"""Removes passages that an earlier document, or an earlier place, already has.

Recompression finds them: rounds replace neighbouring words, then symbols, by
one new symbol, and runs of one symbol by another.  Whether two neighbours
join depends on their names alone, and a new name on the joined names alone,
so every task gives equal passages the same symbols inside.  Spark groups the
symbols of all documents by name.

* A long symbol that stands somewhere earlier is a repeat as a whole.
* A short symbol that stands nowhere else proves that the words around it are
  no repeat.
* What neither settles, mostly the ends of repeats, is compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from zlib import compress, decompress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType

from tasklake.llm.words import BROADCAST_ROWS, join_small
from tasklake.session import cut_lineage

#: Repeats of at least this many words are removed.
WINDOW = 20

#: Short symbols are taken after this many rounds if they have this many words.
SHORT_ROUNDS, SHORT_WORDS = 3, 3

#: Long symbols are taken after every so many rounds.
ROUNDS_BETWEEN = 4

#: Texts, and words, handled together.
ROWS_AT_A_TIME, WORDS_AT_A_TIME = 256, 1 << 18

#: Names are pairs of 64-bit hashes.
_KEYS = "passages one key", "passages two key"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FAR = 1 << 40

#: The least kind of a long symbol.
_LONG = WINDOW + 1


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(a) * _FACTOR + b)


def _word_names(words: list[bytes]) -> np.ndarray:
    codes, distinct = pd.factorize(np.array([*words, b""], dtype=object)[:-1])
    return np.stack([pd.util.hash_array(distinct, hash_key=k, categorize=False)[codes] for k in _KEYS])


def _shifted(x: np.ndarray, by: int, edge) -> np.ndarray:
    """Each place has the value of the place before (1) or after it (-1), the place without one has ``edge``."""
    x = np.roll(x, by)
    x[(0 if by > 0 else len(x) - 1):][:1] = edge
    return x


def _heads(names: np.ndarray, text: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols join the next one in this round, and the coins thrown for each name that decide it."""
    coin = (_mixed(names[0] + np.uint64(number)) & np.uint64(1)).astype(bool)
    return coin & ~_shifted(coin, -1, True) & (text == _shifted(text, -1, -1)), coin


def _short_symbols(names: np.ndarray, text: np.ndarray):
    """Symbols after the first rounds: (names, starts, ends, text, low, high).

    Words ``low`` to ``high`` decide that the symbol stands there: wherever
    they occur, it does.  The end of a text decides too, as a place far away.
    """
    start = np.arange(len(text))
    end = start + 1
    low, high = start, end
    for number in range(SHORT_ROUNDS):
        head, coin = _heads(names, text, number)
        tail = _shifted(head, 1, False)
        next_low, last_high = _shifted(low, -1, _FAR), _shifted(high, 1, 0)
        next_high = np.where(text == _shifted(text, -1, -1), _shifted(high, -1, _FAR), _FAR)
        last_low = np.where(text == _shifted(text, 1, -1), _shifted(low, 1, -_FAR), -_FAR)
        # A symbol that could have joined its neighbour but did not depends on that neighbour.
        on_next, on_last = coin | head, ~coin & ~tail
        low, high = (np.where(on_next, np.minimum(low, next_low), np.where(on_last, np.minimum(low, last_low), low)),
                     np.where(on_next, np.maximum(high, next_high), np.where(on_last, np.maximum(high, last_high), high)))
        names, start, end, text, low, high = _contracted(names, head, tail, start, end, text, low, high)
    return names, start, end, text, low, high


def _contracted(names, head, tail, start, end, text, *others):
    """Symbols after each ``head`` has taken in its ``tail``."""
    at = np.flatnonzero(head)
    names, end = names.copy(), end.copy()
    names[:, at] = _joined(names[:, at], names[:, at + 1])
    end[at] = end[at + 1]
    return names[:, ~tail], start[~tail], end[~tail], text[~tail], *(o[~tail] for o in others)


def _long_symbols(names, start, end, text) -> Iterator[tuple]:
    """(names, starts, ends, text, kinds) of the symbols of at least ``WINDOW`` words, up to one symbol per text."""
    number, since, texts = SHORT_ROUNDS, 0, len(np.unique(text))
    made = np.zeros(len(text), dtype=np.int64)
    while True:
        done = len(text) == texts
        if done or number % ROUNDS_BETWEEN == 0:
            taken = (made >= since) & (end - start >= WINDOW)
            kind = _LONG + np.minimum(made[taken] // ROUNDS_BETWEEN, 63 - _LONG)
            yield names[:, taken], start[taken], end[taken], text[taken], kind
            since = number
        if done:
            return
        first = np.append(True, (names[:, 1:] != names[:, :-1]).any(axis=0) | (text[1:] != text[:-1]))
        if not first.all():
            at = np.flatnonzero(first)
            length = np.diff(np.append(at, len(first)))
            end = end[at + length - 1]
            names, start, text = names[:, at], start[at], text[at]
            names = np.where(length > 1, _joined(names, length.astype(np.uint64)), names)
            made = np.where(length > 1, number, made[at])
        head, _ = _heads(names, text, number)
        made = np.where(head, number, made)
        names, start, end, text, made = _contracted(names, head, _shifted(head, 1, False), start, end, text, made)
        number += 1


def _places(start: np.ndarray, kind) -> np.ndarray:
    """Start and kind in one number that sorts by the start.

    The kind is the number of words for short symbols and windows.  Long
    symbols have the rounds that made them: no two with one start share those.
    """
    return (start.astype(np.int64) << 6) | kind


def _flat(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and text numbers of all words, and where each text begins."""
    names = _word_names([w for ws in words for w in ws])
    return names, np.repeat(np.arange(len(words)), [len(ws) for ws in words]), np.cumsum([0, *map(len, words)])


def _symbols(words: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """(text, name, check, place) of all symbols; short ones have no check and the place of the words that decide them."""
    names, text, begins = _flat(words)
    contracted, start, end, text, low, high = _short_symbols(names, text)
    short = (end - start >= SHORT_WORDS) & (high - low < WINDOW)
    # The deciding words tell more than the symbol: two overlapping blocks of 2, 4, 8 or 16 cover them.
    low, high, found = low[short], high[short], np.zeros(short.sum(), dtype=np.uint64)
    for size, block in _blocks(names[0]):
        fits = (high - low >= size) & (high - low < 2 * size)
        found[fits] = _joined(_joined(block[low[fits]], block[high[fits] - size]), (high - low)[fits].astype(np.uint64))
    parts = [(text[short], found, np.zeros(len(found), dtype=np.uint64), low, high - low)]
    for both, first, _, of, kind in _long_symbols(contracted, start, end, text):
        parts.append((of, both[0], both[1] | np.uint64(1), first, kind))
    text, name, check, low, kind = (np.concatenate(x) for x in zip(*parts, strict=True))
    return text, name, check, _places(low - begins[text], kind)


def _blocks(names: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Names of the 1, 2, 4, 8 and 16 words from each place."""
    size = 1
    while size < WINDOW:
        yield size, names
        names = np.append(_joined(names[:-size], names[size:]), names[len(names) - size:])
        size *= 2


def _open_windows(words: list[list[bytes]], known: pa.Array) -> tuple[np.ndarray, ...]:
    """(text, name, check, place) of windows that ``known`` symbols leave open.

    Repeated long symbols come with them, without a check and with their length as name.
    """
    names, text, begins = _flat(words)
    contracted, start, end, of, _, _ = _short_symbols(names, text)
    long = [(t, _places(s - begins[t], kind), e - s) for _, s, e, t, kind in _long_symbols(contracted, start, end, of)]
    long_of, long, lengths = (np.concatenate(x) for x in zip(*long, strict=True))
    known_of = np.repeat(np.arange(len(words)), known.value_lengths().fill_null(0).to_numpy())
    known = known.flatten().to_numpy()
    low, kind = known >> 6, known & 63
    short = kind < WINDOW

    firsts = pd.MultiIndex.from_arrays([known_of[~short], known[~short]])
    repeat = ~pd.MultiIndex.from_arrays([long_of, long]).isin(firsts)
    again, repeats, lengths = long_of[repeat], long[repeat], lengths[repeat]

    # Windows around a unique symbol, and those inside a repeat, are settled.
    change = np.zeros(len(text) + 1, dtype=np.int64)
    at = begins[known_of[short]]
    np.add.at(change, at + np.maximum(low[short] + kind[short] - WINDOW, 0), 1)
    np.add.at(change, at + low[short] + 1, -1)
    np.add.at(change, begins[again] + (repeats >> 6), 1)
    np.add.at(change, begins[again] + (repeats >> 6) + lengths - WINDOW + 1, -1)
    left = begins[text + 1] - np.arange(len(text))
    places = np.flatnonzero((np.cumsum(change)[:-1] == 0) & (left >= WINDOW))

    named = []
    for lane in names:
        *_, (size, block) = _blocks(lane)
        named.append(_joined(block[places], block[places + WINDOW - size]))
    start = places - begins[text[places]]
    return (np.concatenate([text[places], again]), np.concatenate([named[0], lengths.astype(np.uint64)]),
            np.concatenate([named[1] | np.uint64(1), np.zeros(len(again), np.uint64)]),
            np.concatenate([_places(start, WINDOW), repeats]))


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same places in as few spans as possible."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > ends[:-1])[:len(starts)]
    return starts[first], ends[_shifted(first, -1, True)]


@F.pandas_udf(BinaryType())
def _packed(text: pd.Series) -> pd.Series:
    """Texts in less space, for the shuffle."""
    return text.map(lambda t: compress((t or "").encode(), 1))


@F.pandas_udf(ArrayType(LongType()))
def _repeated(open_windows: pd.Series, originals: pd.Series, repeats: pd.Series) -> pd.Series:
    """Spans (start and end in one number) of windows that are no originals and of repeated symbols, without overlaps."""
    found = []
    for windows, firsts, spans in zip(open_windows, originals, repeats, strict=True):
        starts = np.setdiff1d(windows, firsts).astype(np.int64) >> 6
        spans = np.asarray(spans, dtype=np.int64)
        starts, ends = _merged(np.concatenate([starts, spans >> 32]), np.concatenate([starts + WINDOW, spans & 0xFFFFFFFF]))
        found.append((starts << 32) | ends)
    return pd.Series(found)


def _per_text(docs: DataFrame, kind: str, make: Callable) -> DataFrame:
    """Rows (id, tie, *kind) that ``make`` finds in blocks of texts; ``docs`` has id, tie, text and what else it needs."""
    schema = docs.sparkSession.createDataFrame([], f"id long, tie int, {kind}").schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                words, total = [], 0
                while first + len(words) < batch.num_rows and len(words) < ROWS_AT_A_TIME and total < WORDS_AT_A_TIME:
                    text = batch.column(2)[first + len(words)].as_py() or ""
                    words.append((text.encode() if isinstance(text, str) else decompress(text)).split())
                    total += len(words[-1])
                part = batch.slice(first, len(words))
                of, *columns = make(words, *part.columns[3:])
                found = [part.column(0).take(pa.array(of)), part.column(1).take(pa.array(of)), *columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.view(np.int64)) if isinstance(c, np.ndarray) else c for c in found], schema=arrow)
                first += len(words)

    return docs.mapInArrow(run, schema)


def _without(words: list[list[bytes]], removed: pa.Array, doc_id: pa.Array) -> tuple:
    """Word counts and what is left of each text."""
    kept, gone = [], []
    for ws, spans in zip(words, removed.to_pylist(), strict=True):
        left = []
        last = 0
        for span in spans or []:
            left += ws[last:span >> 32]
            last = span & 0xFFFFFFFF
        left += ws[last:]
        gone.append(len(ws) - len(left))
        kept.append(b" ".join(left))
    return (np.arange(len(words)), doc_id, np.array([len(ws) for ws in words], dtype=np.int64),
            np.array(gone, dtype=np.int64), pa.array(kept, pa.binary()).cast(pa.string()))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents as (id, tie, text, doc_id); ``tie`` tells texts apart that share an id and is 0 for all others."""
    docs = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), "text", F.col("doc_id").cast("long"))
    shared = cut_lineage(docs.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")))
    return join_small(docs, shared, "id", "left").select(
        "id", F.when(F.col("shared"), F.hash("text")).otherwise(0).alias("tie"), "text", "doc_id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the words of repeats.

    ``docs`` has doc_id and text; other columns are ignored.  A word goes if
    it lies in ``WINDOW`` consecutive words that also start earlier: in a
    document of smaller doc_id, or before in the same one.  Repeats are judged
    on the texts as given.  Words are separated by ASCII white space and
    joined by one space in ``kept``.  NULL texts have no words.  Documents
    without an id come first, different texts with one id go by their hash,
    and repeated rows count as one document, so they get equal results.
    """
    docs = _keyed(docs)
    symbols = "name long, check long, place long"
    first = F.min(F.struct("id", "tie", "place")).alias("first")

    named = _per_text(docs.select("id", "tie", "text"), symbols, _symbols)
    # A short symbol found twice, or a long one that is not the first, tells nothing here.
    firsts = named.groupBy("name", "check").agg(first, F.count("*").alias("n")).where("check <> 0 OR n = 1")
    known = firsts.select("first.*").groupBy("id", "tie").agg(F.collect_list("place").alias("known"))
    packed = docs.select("id", "tie", _packed("text").alias("text"))
    found = _per_text(packed.join(known, ["id", "tie"], "left"), symbols, _open_windows).persist()

    originals = found.where("check <> 0").groupBy("name", "check").agg(first).select("first.*")
    start = F.shiftright("place", 6)
    kinds = [found.where("check <> 0"), originals, found.where("check = 0").withColumn(
        "place", F.shiftleft(start, 32) + start + F.col("name"))]
    every = reduce(DataFrame.unionByName, [k.select("id", "tie", "place", F.lit(i).alias("kind")) for i, k in enumerate(kinds)])
    of_kind = [F.collect_list(F.when(F.col("kind") == i, F.col("place"))).alias(f"places_{i}") for i in range(3)]
    removed = cut_lineage(every.groupBy("id", "tie").agg(*of_kind).select(
        "id", "tie", _repeated("places_0", "places_1", "places_2").alias("removed")).where("size(removed) > 0"))
    found.unpersist()
    if (removed.agg(F.sum(F.size("removed") + 2)).first()[0] or 0) <= BROADCAST_ROWS:
        removed = F.broadcast(removed)
    whole = docs.join(removed, ["id", "tie"], "left").select("id", "tie", "text", "removed", "doc_id")
    return _per_text(whole, "doc_id long, n_words long, n_removed long, kept string", _without).drop("id", "tie")
