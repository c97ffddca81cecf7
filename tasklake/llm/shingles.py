"""Distinct word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tasklake.llm.words import BLANKS, SHINGLE_WORDS

#: Texts hashed together, and bytes of text for which intermediate arrays exist at a time.
ROWS_AT_A_TIME, BYTES_AT_A_TIME = 256, 1 << 20

_BASE = 0x9E3779B97F4A7C15
_IS_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
#: A random number for each byte; A-Z have those of a-z.
_LETTERS = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.full(n, b, dtype=np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its hash.  The last byte is a blank."""
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(1 << (len(data) - 1).bit_length(), 2 * BYTES_AT_A_TIME))
    sums = np.cumsum(_LETTERS[data] * powers[:len(data)])
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return starts, _mixed((sums[ends - 1] - before) * inverses[starts])


def distinct_shingles(texts: list[bytes | None]) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; A-Z count as a-z.

    A text of fewer words than a shingle has is one shingle; without words it has none.
    """
    data = np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]), dtype=np.uint8)
    found, first = [], 0
    while first < len(data):  # blocks end at blanks, so no word is cut
        last = first + BYTES_AT_A_TIME
        while last < len(data) and not _IS_BLANK[data[last - 1]]:
            last += 1
        starts, hashes = _words(data[first:last])
        found.append((starts + first, hashes))
        first = last
    starts, hashes = (np.concatenate(x) for x in zip(*found, strict=True))

    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    until = np.searchsorted(starts, ends)
    counts = np.diff(until, prepend=0)
    # Zeros after each text fill the windows of short ones and keep texts apart.
    gap = SHINGLE_WORDS - 1
    spaced = np.zeros(len(hashes) + gap * len(texts), dtype=np.uint64)
    spaced[np.arange(len(hashes)) + gap * np.repeat(np.arange(len(texts)), counts)] = hashes
    rolled = np.zeros(len(spaced) - gap, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(_BASE) + spaced[k:len(rolled) + k]
    rolled = _mixed(rolled)
    begins = until - counts + gap * np.arange(len(texts))
    sizes = np.maximum(counts - gap, np.minimum(counts, 1))
    return [np.unique(rolled[b:b + n]) for b, n in zip(begins, sizes, strict=True)]


def lists(items: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow column with one list of numbers for each array."""
    offsets = np.cumsum([0, *map(len, items)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(items), kind))


def from_shingles(docs: DataFrame, columns: str, make: Callable[[list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """Replace ``text`` by ``columns`` (names and types), which ``make`` derives from each text's shingles."""
    at = docs.columns.index("text")
    added = docs.sparkSession.createDataFrame([], columns).schema
    schema = docs.drop("text").select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in added]).schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                made = make(distinct_shingles(part.column(at).cast(pa.binary()).to_pylist()))
                kept = [c for i, c in enumerate(part.columns) if i != at]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip([*kept, *made], arrow, strict=True)], schema=arrow)

    return docs.mapInArrow(run, schema)
