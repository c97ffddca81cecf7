"""BPE encoding with a transducer for frequent words, and decoding.

Between white space, a text's pieces are encoded independently of each other.
Frequent pieces are looked up in a minimal acyclic automaton whose paths add
up to the piece's position in a table of ids; executors map it into memory
from one file.  All other pieces go through the tokenizer's own merges, so
the ids are exact whatever the lexicon holds.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasklake.llm.words import split_words

#: Frequent words that the lexicon holds, and the longest in bytes.
LEXICON_WORDS, LEXICON_WORD_BYTES = 1 << 16, 40

#: Pieces that a worker remembers, and documents that it handles at a time.
REMEMBERED, ROWS_AT_A_TIME = 500_000, 256


def _minimal_automaton(words: list[bytes]) -> list[list]:
    """States of the smallest acyclic automaton of sorted distinct words: [accepts, {byte: state}]."""
    states, known, path = [[False, {}]], {}, [0]

    def close(length: int) -> None:
        """Share finished suffixes of the previous word beyond its first ``length`` bytes."""
        while len(path) > length + 1:
            state, parent = path.pop(), path[-1]
            key = (states[state][0], *states[state][1].items())
            same = known.setdefault(key, state)
            if same != state:
                states[parent][1][last[len(path) - 1]] = same

    last = b""
    for word in words:
        close(len(os.path.commonprefix([word, last])))
        for byte in word[len(path) - 1:]:
            states.append([False, {}])
            states[path[-1]][1][byte] = len(states) - 1
            path.append(len(states) - 1)
        states[path[-1]][0], last = True, word
    close(0)
    return states


class Lexicon:
    """A transducer from words to token ids in one array of 32-bit numbers.

    Layout: counts of states, byte classes, words and ids; the class of each
    byte; for each state and class the next state (0: none) and the number of
    words to skip; whether a state accepts; where each word's ids start; the ids.
    """

    def __init__(self, data: np.ndarray):
        states, classes, words, ids = map(int, data[:4])
        cuts = np.cumsum([4, 256, states * classes, states * classes, states, words + 1, ids])
        self.classes, following, skipped, self.accepts, self.starts, self.ids = (
            data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
        self.following, self.skipped = (x.reshape(states, classes) for x in (following, skipped))

    @staticmethod
    def compile(entries: dict[bytes, list[int]]) -> np.ndarray:
        words = sorted(w for w in entries if w)
        states = _minimal_automaton(words)
        order, reached, stack = [], set(), [(0, False)]
        while stack:  # children before parents
            state, ready = stack.pop()
            if ready:
                order.append(state)
            elif state not in reached:
                reached.add(state)
                stack.append((state, True))
                stack += [(s, False) for s in states[state][1].values()]
        place = {s: i for i, s in enumerate(reversed(order))}  # the root comes first
        letters = sorted({b for w in words for b in w})
        classes = np.zeros(256, dtype=np.int32)
        classes[letters] = np.arange(1, len(letters) + 1)
        following, skipped = np.zeros((2, len(order), len(letters) + 1), dtype=np.int32)
        accepts, below = np.zeros(len(order), dtype=np.int32), {}
        for state in order:
            n = accepts[place[state]] = int(states[state][0])
            for byte, target in sorted(states[state][1].items()):
                following[place[state], classes[byte]] = place[target]
                skipped[place[state], classes[byte]] = n
                n += below[target]
            below[state] = n
        starts = np.cumsum([0, *(len(entries[w]) for w in words)])
        ids = [i for w in words for i in entries[w]]
        parts = ([len(order), len(letters) + 1, len(words), len(ids)], classes, following.ravel(), skipped.ravel(),
                 accepts, starts, ids)
        return np.concatenate([np.asarray(p, dtype=np.int32) for p in parts])

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Ids of each word as little-endian 32-bit numbers; None for words that are not in the lexicon."""
        out: list[bytes | None] = [None] * len(words)
        live = np.array([i for i, w in enumerate(words) if 0 < len(w) <= LEXICON_WORD_BYTES], dtype=np.int64)
        if not len(live) or len(self.starts) < 2:
            return out
        letters = np.array([words[i] for i in live], dtype=f"S{LEXICON_WORD_BYTES}").view(np.uint8)
        letters = letters.reshape(len(live), LEXICON_WORD_BYTES)
        sizes = np.array([len(words[i]) for i in live])
        state, index = np.zeros((2, len(live)), dtype=np.int64)
        alive = np.ones(len(live), dtype=bool)
        for k in range(int(sizes.max())):
            at = np.flatnonzero(alive & (sizes > k))
            letter = self.classes[letters[at, k]]
            index[at] += self.skipped[state[at], letter]
            state[at] = self.following[state[at], letter]
            alive[at] = state[at] > 0
        for i in np.flatnonzero(alive & (self.accepts[state] > 0)):
            a, b = self.starts[index[i]], self.starts[index[i] + 1]
            out[live[i]] = self.ids[a:b].astype("<u4").tobytes()
        return out


def _ids(encodings: Iterable) -> list[bytes]:
    return [np.array(e.ids, dtype="<u4").tobytes() for e in encodings]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _frequent_words(texts: DataFrame, most: int) -> list[str]:
    """The most frequent words of ``text``, ``most`` at the utmost.

    Words are counted by level of frequency first, a sixteenth of a doubling
    each, and only whole levels that fit are collected.  Which words they are
    decides about speed alone.
    """
    counts = texts.where("text IS NOT NULL").select(F.explode(split_words(F.col("text"))).alias("word")).groupBy("word").count()
    levelled = counts.where((F.octet_length("word") <= LEXICON_WORD_BYTES) & (F.col("count") > 1)).select(
        "word", F.floor(16 * F.log2("count")).cast("int").alias("level")).persist()
    least, total = None, 0
    for row in levelled.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 16 * 64 levels
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    words = [] if least is None else [r["word"] for r in levelled.where(F.col("level") >= least).select("word").collect()]
    levelled.unpersist()
    return words


def build_lexicon(docs: DataFrame, definition: str, text: str = "text", words: int = LEXICON_WORDS) -> str:
    """Compile frequent words of all documents; returns the name under which executors find the file."""
    spark = docs.sparkSession
    frequent = _frequent_words(docs.select(F.col(f"`{text}`").alias("text")), words)
    encoded = _tokenizer(definition).encode_batch(frequent, add_special_tokens=False)
    data = Lexicon.compile({w.encode(): e.ids for w, e in zip(frequent, encoded, strict=True)})
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="lexicon-")), f"lexicon-{uuid.uuid4().hex}.npy")
    np.save(path, data)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=2)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


class _Encoder:
    """Encodes texts of one worker; remembers the pieces it has met."""

    def __init__(self, definition: str, lexicon: Lexicon):
        self.tokenizer, self.lexicon, self.known = _tokenizer(definition), lexicon, {}

    def learn(self, pieces: set[bytes]) -> None:
        new = list(pieces - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(pieces)
        found = self.lexicon.find(new)
        rest = [i for i, ids in enumerate(found) if ids is None]
        merged = _ids(self.tokenizer.encode_batch([new[i].decode() for i in rest], add_special_tokens=False))
        for i, ids in zip(rest, merged, strict=True):
            found[i] = ids
        self.known.update(zip(new, found, strict=True))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        pieces = [(t or b"").split() for t in texts]
        self.learn(set().union(*pieces))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]


def _add_column(docs: DataFrame, name: str, kind: str, source: str, start) -> DataFrame:
    """Add a column that ``start()`` returns a function for, from lists of values to lists of values."""
    docs = docs.drop(name)
    at = docs.columns.index(source)
    arrow = {"binary": pa.binary(), "string": pa.string()}[kind]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_A_TIME):
                part = batch.slice(first, ROWS_AT_A_TIME)
                values = convert(part.column(at).cast(pa.binary()).to_pylist())
                made = pa.array(values, pa.binary()).cast(arrow)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, name])

    return docs.mapInArrow(run, docs.select("*", F.lit(None).cast(kind).alias(name)).schema)


def encode(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``ids``: the tokenizer's ids of every whole text, packed as little-endian 32-bit numbers.

    ``definition`` is the JSON of a tokenizer that drops white space and
    encodes words one by one.  A NULL text has no ids.  A column called
    ``ids`` is replaced; all others pass through.
    """
    name = build_lexicon(docs, definition, text)
    held = docs.sparkSession.sparkContext.broadcast(definition)
    return _add_column(docs, "ids", "binary", text, lambda: _Encoder(held.value, _mapped(name)).encode)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``: the text that the tokenizer makes of ``ids``, special tokens included."""
    held = encoded.sparkSession.sparkContext.broadcast(definition)

    def start():
        tokenizer = _tokenizer(held.value)
        pieces = [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size())]
        return lambda rows: [b" ".join(map(pieces.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))
                             for ids in rows]

    return _add_column(encoded, "decoded", "string", "ids", start)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON; by default the word-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
