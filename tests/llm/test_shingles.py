"""Hashed shingles against shingles cut from the words."""

from __future__ import annotations

import random

from tasklake.llm.shingles import BYTES_AT_A_TIME, distinct_shingles


def _expected(text):
    words = (text or b"").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_two_texts_share_as_many_hashes_as_shingles():
    rng = random.Random(3)  # made-up words of few letters, so that many shingles repeat
    texts = [b" ".join(rng.choices([b"a", b"B", b"b", b"ab", b"\xc3\x84"], k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, b"", b" \n", b"a b", b"A\tb ", b"a b c d", b"a b c d e", b"x" * (2 * BYTES_AT_A_TIME) + b" a b"]
    sets = distinct_shingles(texts)
    for text, found in zip(texts, sets, strict=True):
        for other, of_other in zip(texts, sets, strict=True):
            assert len(set(found.tolist()) & set(of_other.tolist())) == len(_expected(text) & _expected(other))


def test_hashes_do_not_depend_on_neighbouring_texts():
    long = b"one two three four five six " * (BYTES_AT_A_TIME // 20)
    assert distinct_shingles([b"a b", long, None])[1].tolist() == distinct_shingles([long])[0].tolist()
