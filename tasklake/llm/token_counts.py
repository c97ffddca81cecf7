"""Token counts that follow edits: segment trees over pre-tokens, updated where a text changed.

A tree's leaves cover short runs of pre-tokens; each node holds the characters and
tokens below it.  An edit re-encodes the leaves it touches plus the few
characters before it that could join it, and stops at the first old leaf
border that is still a border.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pre-tokens of byte-level BPE: contractions, words, numbers, marks and white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_PRE_TOKENS = 64

#: A pre-token's end depends on at most this many characters after it.
LOOK_AHEAD = 3

REMEMBERED = 500_000
TREE = "struct<chars:array<int>,tokens:array<int>>"


class Counter:
    """Counts the tokens of pre-tokens; remembers those it has met."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
        self.pattern, self.known = regex.compile(PRE_TOKEN), {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n

    def build(self, text: str) -> tuple[list[int], list[int]]:
        """The tree of a text as two heaps: node i has the children 2i and 2i + 1, the root is node 1."""
        pieces = self.pattern.findall(text)
        return self._tree(self._leaves(pieces))

    def _leaves(self, pieces: list[str]) -> list[tuple[int, int]]:
        """Characters and tokens of leaves that share the pieces evenly, each under twice LEAF_PRE_TOKENS."""
        step = -(-len(pieces) // max(1, len(pieces) // LEAF_PRE_TOKENS)) or 1
        runs = (pieces[i:i + step] for i in range(0, len(pieces), step))
        return [(sum(map(len, run)), sum(map(self.count, run))) for run in runs]

    @staticmethod
    def _tree(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
        width = 1 << max(0, len(leaves) - 1).bit_length()
        rest = [0] * (width - len(leaves))
        chars, tokens = ([0] * width + [leaf[k] for leaf in leaves] + rest for k in (0, 1))
        for i in range(width - 1, 0, -1):
            chars[i], tokens[i] = chars[2 * i] + chars[2 * i + 1], tokens[2 * i] + tokens[2 * i + 1]
        return chars, tokens

    def edit(self, text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str) -> tuple[str, int]:
        """Replace text[start:end], update the tree in place; returns the text and the characters re-encoded.

        What was encoded again becomes new leaves.  If they outnumber the
        leaves they replace, the tree is built anew from the counts of all leaves.
        """
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        width, leaf, left = len(chars) // 2, 1, max(0, start - LOOK_AHEAD)
        offset = left
        while leaf < width:  # down to the leaf that holds character ``left``
            leaf *= 2
            if offset >= chars[leaf] and chars[leaf + 1]:
                offset -= chars[leaf]
                leaf += 1
        begin = left - offset
        border, last = begin + chars[leaf], leaf
        shift = len(new) - (end - start)
        text = text[:start] + new + text[end:]
        at, pieces = begin, []
        for match in self.pattern.finditer(text, begin):
            while last < 2 * width - 1 and (border < end or border + shift < at):
                last += 1
                border += chars[last]
            if border >= end and border + shift == at:
                break
            pieces.append(match[0])
            at = match.end()
        else:  # re-encoded to the end of the text
            last = 2 * width - 1
        new_leaves = self._leaves(pieces)
        if len(new_leaves) > last - leaf + 1:
            old = [*zip(chars, tokens, strict=True)]
            kept = [[x for x in part if x[0]] for part in (old[width:leaf], old[last + 1:])]
            chars[:], tokens[:] = self._tree([*kept[0], *new_leaves, *kept[1]])
        else:
            new_leaves += [(0, 0)] * (last - leaf + 1 - len(new_leaves))
            for i, (size, count) in enumerate(new_leaves, start=leaf):
                self._set(chars, tokens, i, size, count)
        return text, at - begin

    @staticmethod
    def _set(chars: list[int], tokens: list[int], leaf: int, size: int, count: int) -> None:
        more, extra = size - chars[leaf], count - tokens[leaf]
        while leaf and (more or extra):
            chars[leaf] += more
            tokens[leaf] += extra
            leaf //= 2


@lru_cache(maxsize=1)
def _counter(ranks: bytes) -> Counter:
    return Counter(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file of base64 tokens and ranks; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``tree``, the token counts of each text by segment; a NULL text counts as empty."""
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf(TREE)
    def trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(held.value)
        for texts in batches:
            yield pd.DataFrame([counter.build(t or "") for t in texts], columns=["chars", "tokens"])

    return docs.withColumn("tree", trees("text"))


def apply_edits(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Apply each row's ``edits`` in order to ``text`` and ``tree``; adds ``reencoded_chars``.

    An edit (start, end, text) replaces the characters from start to end of
    the text that the edits before it left; positions outside the text are
    moved to its nearest end.  NULL edits change nothing, and a NULL
    replacement deletes.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("struct<text:string,chars:array<int>,tokens:array<int>,reencoded_chars:long>")
    def edited(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = _counter(held.value)
        for texts, trees, edits in batches:
            rows = []
            for text, chars, tokens, changes in zip(texts, trees["chars"], trees["tokens"], edits, strict=True):
                text, chars, tokens, seen = text or "", list(map(int, chars)), list(map(int, tokens)), 0
                for change in changes if changes is not None else ():
                    if change is not None:
                        start, end = int(change["start"]), int(change["end"])
                        text, n = counter.edit(text, chars, tokens, start, end, change["text"] or "")
                        seen += n
                rows.append((text, chars, tokens, seen))
            yield pd.DataFrame(rows, columns=["text", "chars", "tokens", "reencoded_chars"])

    name = max(docs.columns, key=len) + "_edited"  # longer than, and so different from, every other name
    return docs.withColumn(name, edited("text", "tree", "edits")).withColumns({
        "text": F.col(f"`{name}`.text"), "tree": F.struct(f"`{name}`.chars", f"`{name}`.tokens"),
        "reencoded_chars": F.col(f"`{name}`.reencoded_chars")}).drop(name, "edits")


def total(tree: str = "tree"):
    """The number of tokens of a whole text: the root of its tree."""
    return F.get(F.col(f"{tree}.tokens"), F.lit(1)).cast("long")
