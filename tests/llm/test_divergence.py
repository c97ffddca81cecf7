"""Source divergences against plain Python arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tasklake.llm import divergence


def _expected(rows, least):
    terms_of = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        docs[lang].update(set(terms_of(text)))
        counts[lang, source].update(terms_of(text))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        q = shares(whole)
        for s in sources:
            p = shares(counts[lang, s])
            found = {"pair": [(o, sum(abs(p[t] - v) for t, v in shares(counts[lang, o]).items())) for o in sources - {s}],
                     "term": [(t, p[t] - q[t]) for t in kept if counts[lang, s][t] and p[t] > q[t]]}
            for part, items in found.items():
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(items, 1) if part == "pair" or r <= 50]
    return sorted(out)


def _made(n):
    """Made-up texts in which each source prefers other words."""
    rng = random.Random(4)
    words = ["the", "The", "of", "über", "naïve", "x1y", "don't", "日本", " ", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(None, None, None), ("", "", ""), ("fr", "s1", "12 34"), ("fr", "s2", None), ("fr", "s3", "seul")]
    for _ in range(n):
        source = rng.randrange(4)
        rows.append((rng.choice(["en", "de", None]), f"s{source}",
                     " ".join(rng.choices(words, weights=[1 + (i * (source + 1)) % 7 for i in range(len(words))], k=30))))
    return rows


def test_equals_plain_arithmetic(spark, monkeypatch):
    rows = _made(400)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int")
    out = divergence.source_divergence(frame)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, out.collect())) == _expected(rows, divergence.LEAST_DOCUMENTS)
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_equals_plain_arithmetic_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == _expected(rows, divergence.LEAST_DOCUMENTS)


def test_stripes_that_leave_early_add_up(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(divergence, "COUNTS_HELD", 3)
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "source": ["a", "b", "a"], "text": ["x y z w", "x x", "x"]})
    rows = [r for b in divergence._fold(iter([batch])) for r in b.to_pylist()]
    x = [r for r in rows if r["term"] == "x"]
    assert len(x) > 1
    assert sum(r["docs"] for r in x) == 3
    assert sum(c["n"] for r in x for c in r["counts"]) == 4


def test_shares_of_large_counts_are_exact():
    part, whole = np.array([10**15 - 7, 1, 3]), np.array([8 * 10**15 + 1, 3, 3])
    assert divergence.billionths(part, whole).tolist() == [10**9 * int(p) // int(w) for p, w in zip(part, whole)]
