"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random
import re

from tasklake.llm import repeats


def expected(rows):
    """Sorted (doc_id, n_words, n_removed, kept), by remembering every window."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _made():
    """Made-up words: copies with edits, a common passage, runs and periods, and passages at the limit."""
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "The", "é x", *("".join(rng.choices("abcdef", k=3)) for _ in range(4))])
    passage = [word() for _ in range(55)]
    texts = [None, "", " \n", "one", " ".join(["a"] * 19), " ".join(["a"] * 20), " ".join(["a"] * 90), " ".join("ab" * 30),
             " ".join("abc" * 40), "\t".join("abc" * 40)]
    for _ in range(30):
        words = [word() for _ in range(rng.randint(10, 400))]
        for _ in range(rng.randint(1, 5)):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            words = [*words]
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = word()
            words = words[rng.randint(0, 3):]
    for length in (*range(18, 24), 55, 55, 55):
        start = rng.randint(0, 55 - length)
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 30))), *passage[start:start + length],
                               *(word() for _ in range(rng.randint(0, 30)))]))
    rng.shuffle(texts)
    return list(enumerate(texts, start=5))


def test_equals_a_comparison_of_all_windows(spark, small):
    rows = _made()
    made = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, span int")
    given = spark.read.parquet(f"{small}/documents.parquet")
    for frame, texts in ((made, rows), (given, [(r["doc_id"], r["text"]) for r in given.collect()])):
        out = repeats.remove_repeats(frame)
        assert out.columns == ["doc_id", "n_words", "n_removed", "kept"]
        assert sorted(map(tuple, out.collect())) == expected(texts)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = [(None, text), (1, text), (1, text), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = repeats.remove_repeats(frame).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in out) == [(0, 0), (1, 25), (1, 25), (2, 0)]
    empty = spark.createDataFrame([(1, None), (2, " ")], "doc_id long, text string")
    assert {tuple(r) for r in repeats.remove_repeats(empty).collect()} == {(1, 0, 0, ""), (2, 0, 0, "")}
    assert repeats.remove_repeats(frame.limit(0)).count() == 0


def test_symbols_of_equal_passages_agree():
    rng = random.Random(1)
    passage = [str(rng.random()).encode() for _ in range(200)]
    others = [[str(rng.random()).encode() for _ in range(n)] for n in (13, 40, 7, 5)]
    _, name, check, _ = repeats._symbols([others[0] + passage + others[1], others[2] + passage + others[3]])
    long = name[check > 0]
    assert len(long) > len(set(long))
