"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tasklake.llm import near_duplicates


def _expected(rows):
    """doc_id -> (set size, smallest reachable id), from all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def _corpus():
    """Made-up words; copies with edits around the limit, chains of edits and a common passage."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=3))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "a b c d", "A b c\td ", "a b c d e"]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            for _ in range(rng.randint(0, 3)):
                words = [*words]
                words[rng.randrange(len(words))] = word()
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(0, 40)))]) for _ in range(50)]
    return list(enumerate(texts, start=3))


def test_groups_equal_a_comparison_of_all_pairs(spark, small):
    rows = _corpus()
    made = spark.createDataFrame(rows, "doc_id long, text string")
    given = spark.read.parquet(f"{small}/documents.parquet")
    for frame, texts in ((made, rows), (given, [(r["doc_id"], r["text"]) for r in given.collect()])):
        out = near_duplicates.near_duplicates(frame).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in out} == _expected(texts)
        assert len(out) == len(texts)


def test_one_document_of_each_group_stays(spark):
    text = "the same seven words are said again"
    rows = [(2, text, 1), (2, text, 1), (1, text, 2), (None, text, 3), (5, None, 4), (6, "", 4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, set int")
    kept = near_duplicates.keep_first(frame)
    assert kept.columns == frame.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 5, 6]
    assert near_duplicates.keep_first(frame.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    text, other = "the same seven words are said again", "a text of its own without any copy"
    third, fourth = "one more text that has no copy at all", "what stands here is said nowhere else"
    rows = [(1, text), (2, text), (2, other), (7, fourth), (7, third), (7, third), (8, ""), (8, " ")]
    kept = near_duplicates.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, text), (2, other), (7, fourth), (7, third), (8, ""), (8, " ")])
