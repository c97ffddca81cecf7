"""URL cascade, decontamination, archives, BPE and token counts against plain versions or exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasklake.llm import bpe, decontaminate, queries, token_counts, url_filter, warc


#: The rules of the query and some bare domains.
URL_ENTRIES = queries.URL_RULES | dict.fromkeys([
    "cheap-pills.example.com", "free-bets.example.com", "adult-x.example.net", "spam-farm.example.org",
    "casino-win.example.org", "ads-track.example.org"], "block")


def _judge(url, entries):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [e for e in entries for h, s, p in [e.partition("/")] if ("." + host).endswith("." + h) and path.startswith(s + p)]
    rules, domains = ([e for e in fits if ("/" in e) is slash] for slash in (True, False))
    best = max(rules or domains, key=len, default=None)
    return host, path, best if rules else None, entries[best] if best else "allow"


def test_url_verdicts_equal_brute_force(spark, small):
    odd = [None, "", "no scheme", "http://", "https://EXAMPLE.org", "https://a.Example.ORG/es/x?y#z", "x://org/", "http://notexample.org/es/",
           "http://example.org/en/1", "http://example.org/en/2", "http://www.spam-farm.example.org", "http://com/de/://x", "http://É.com/fr/"]
    pages = spark.createDataFrame([(u, "x") for u in odd * 2], "url string, candidates string").unionByName(
        spark.read.parquet(f"{small}/pages.parquet").select("url", F.lit("x").alias("candidates")))
    out = url_filter.judge_urls(pages.withColumn("at", F.lit(1)), URL_ENTRIES).collect()
    assert len(out) == pages.count() and {(r["candidates"], r["at"]) for r in out} == {("x", 1)}
    for r in out:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == _judge(r["url"], URL_ENTRIES)
    assert url_filter.judge_urls(pages.limit(0), URL_ENTRIES).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


def test_spam_sites_are_blocked_under_every_top_level_domain(spark, tmp_path):
    hosts = {f"{www}{site}.{end}": f"{site}.{end}" for site in ("casino-win.example", "adult-x.example")
             for end in ("com", "net", "info") for www in ("", "www.")}
    hosts |= dict.fromkeys(["notcasino-win.example.com", "casino-win.example", "casino-win.example.other.com"])
    pages = [(i, f"http://{host}/x") for i, host in enumerate(hosts)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    out = {r["host"]: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert {h: r["listed_domain"] for h, r in out.items()} == hosts
    assert all((r["verdict"] == "block") == (hosts[h] is not None) for h, r in out.items())


def test_long_lists_come_as_a_frame(spark):
    pages = spark.range(3000).select(F.format_string("http://a.site%d.com/x", "id").alias("url"), "id")
    entries = spark.range(0, 6000, 3).select(F.format_string("site%d.com", "id").alias("entry"), F.lit("block").alias("verdict"))
    entries = entries.union(spark.createDataFrame([("site3.com", "allow"), (None, "block")], "entry string, verdict string"))
    out = url_filter.judge_urls(pages, entries).collect()
    assert len(out) == 3000 and all((r["verdict"] == "block") == (r["id"] % 3 == 0) for r in out)


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = spark.range(0, 30000, 17).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(listed, universe)
    keys = universe.select("key", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2")).toPandas()
    found = cascade.contains(keys["h1"].to_numpy(), keys["h2"].to_numpy())
    assert (found == (keys["key"].str[1:].astype(int) % 17 == 0)).all()
    assert len(cascade.levels) > 1 and sum(len(w) for _, w in cascade.levels) * 64 < 30 * 1765


def _windows(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_leaks_equal_brute_force(spark, small):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 40)))) for i in range(60)] + [(60, ""), (61, None), (None, "no id but words here")]
    docs = []
    for i in range(200):
        words = [word() for _ in range(rng.randint(0, 300))]
        piece = (rng.choice(items)[1] or "").split()
        piece = piece[rng.randint(0, 2):len(piece) - rng.randint(0, 9)]
        docs.append((i, " ".join([*words, *piece, word()]) if i % 9 else " ".join(piece)))
    docs += [(5, docs[5][1]), (None, items[7][1].upper()), (300, None), (301, "no id but words here")]
    frames = [(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")),
              tuple(spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))]
    for given, tests in frames:
        rows, sets = given.collect(), {r["item_id"]: _windows(r["text"]) for r in tests.collect()}
        want = {(r["doc_id"], i) for r in rows for w in [_windows(r["text"])] for i, s in sets.items()
                if s and 4 * len(s & w) >= 3 * len(s)}
        assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(given, tests).collect()} == want and want
        kept = decontaminate.remove_leaks(given, tests)
        assert kept.columns == given.columns
        assert sorted(kept.toPandas()["doc_id"].dropna()) == sorted(
            r["doc_id"] for r in rows if r["doc_id"] is not None and r["doc_id"] not in {d for d, _ in want})
    assert decontaminate.find_leaks(given.limit(0), tests).count() == 0 and decontaminate.remove_leaks(given, tests.limit(0)).count() == len(rows)


def test_archives_round_trip(spark, small):
    odd = [(1, "http://a/\r\nX: y", "same é"), (2, None, "same é"), (3, "u", None), (4, "u", ""), (None, "u", "alone"), (7, "u", "x\r\n\r\ny" * 900),
           (-5, "u", "same é"), (1 << 60, "u", "far"), (7, "u", "x\r\n\r\ny" * 900)]
    given = spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url", "html")
    for frame, size in ((spark.createDataFrame(odd, "page_id long, url string, html string"), 50), (given, 20_000)):
        rows = [(r["page_id"], (r["html"] or "").encode()) for r in frame.collect()]
        first = {}
        for page_id, data in rows:
            if page_id is not None:
                first[data] = min(page_id, first.get(data, page_id))
        folder = warc.write_archives(frame, block_bytes=4 * size, file_bytes=size)
        out = warc.read_archives(spark, folder).collect()
        want = sorted(((p, len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), first.get(d) if first.get(d) != p else None)
                       for p, d in rows), key=repr)
        assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in out), key=repr) == want
        assert all((r["record_type"] == "revisit") == (r["refers_to"] is not None) == (r["payload"] is None) for r in out)
    again = warc.write_archives(given, block_bytes=4 * size, file_bytes=size)
    bytes_of = lambda f: {n: open(os.path.join(f.removeprefix("file:"), n), "rb").read()
                          for n in os.listdir(f.removeprefix("file:")) if n.endswith(".gz")}
    assert bytes_of(folder) == bytes_of(again) and len(bytes_of(folder)) > 3
    assert warc.read_archives(spark, warc.write_archives(given.limit(0))).count() == 0


def test_far_off_and_repeated_ids_do_not_crowd_a_block(spark):
    """Dense ids beside one far away, and one id with a third of all pages."""
    ids = [*range(200), 10**15, *[500] * 100]
    pages = spark.createDataFrame([(p, "u", f"{i:0100d}") for i, p in enumerate(ids)], "page_id long, url string, html string")
    folder = warc.write_archives(pages, block_bytes=1000)
    files = spark.read.json(f"{folder}/manifest").collect()
    assert sum(f["records"] for f in files) == len(ids) and max(f["records"] for f in files) <= 20
    assert sorted(r["page_id"] for r in warc.read_archives(spark, folder).collect()) == sorted(ids)


#: Made-up texts with control strings, unusual spaces, marks and case forms.
ODD_TEXTS = [None, "", " \n", "Hello WORLD's it'll a\x1cb ΑΣ c\xa0d", "a<|endoftext|>b <|endoftext |> İx é ́", "x" * 3000,
             "ﬁ ½ 12345 \u2028 !!! ...a'ra 're", "日本語 テスト🦊🦊", "the the the"]


def test_bpe_equals_the_tokenizer(spark, small):
    definition = bpe.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    given = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, ids int")
    for frame in (odd, given):
        for r in bpe.decode(bpe.encode(frame, definition), definition).collect():
            ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
            assert np.frombuffer(r["ids"], "<u4").tolist() == ids
            assert r["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.encode(given.limit(0), definition).count() == 0


def test_lexicon_is_minimal_and_exact():
    entries = {w.encode(): [i, i + 1][:1 + i % 2] for i, w in enumerate(["tap", "taps", "top", "tops", "é", "stop", "stops"])}
    data = bpe.Lexicon.compile(entries)
    assert int(data[0]) == 8
    words = [*entries, b"", b"ta", b"tapss", b"x" * 99, b"tap\0"]
    want = [np.array(entries[w], "<u4").tobytes() if w in entries else None for w in words]
    assert bpe.Lexicon(data).find(words) == want
    assert bpe.Lexicon(bpe.Lexicon.compile({})).find([b"a"]) == [None]


@pytest.fixture(scope="module")
def ranks():
    return token_counts.read_ranks()


def test_counts_after_edits_equal_a_new_count(ranks):
    counter, rng = token_counts.Counter(ranks), random.Random(11)
    parts = ["a", "word", " ", "  ", "\n", "'re", "'", "r", "e", "42", " é", "🦊", "!?", "\t"]
    text = lambda n: "".join(rng.choices(parts, k=n))
    for _ in range(300):
        now = text(rng.choice([0, 3, 50, 900]))
        chars, tokens = counter.build(now)
        for _ in range(6):
            a = rng.randint(0, len(now))
            b = rng.choice([a, min(len(now), a + rng.randint(0, 40)), len(now)])
            new = text(rng.choice([0, 1, 2, 30]))
            want = now[:a] + new + now[b:]
            now, _ = counter.edit(now, chars, tokens, a, b, new)
            assert now == want
            assert (chars[1], tokens[1]) == (len(now), len(counter.encoding.encode_ordinary(now)))


def test_a_large_insert_is_split_into_leaves(ranks):
    counter = token_counts.Counter(ranks)
    chars, tokens = counter.build("")
    text, _ = counter.edit("", chars, tokens, 0, 0, "some words " * 30_000)
    for at in (0, 1000, 329_990):
        text, seen = counter.edit(text, chars, tokens, at, at + 1, "x")
        assert seen < 1500
    assert (chars[1], tokens[1]) == (len(text), len(counter.encoding.encode_ordinary(text)))


def test_edits_keep_other_columns_and_empty_tables(spark, ranks):
    docs = spark.createDataFrame([("ab", 7, [(0, 1, "c")])], "text string, edited int, edits array<struct<start:int,end:int,text:string>>")
    out = token_counts.apply_edits(token_counts.count_tokens(docs, ranks), ranks)
    assert out.columns == ["text", "edited", "tree", "reencoded_chars"] and out.first()["edited"] == 7
    assert token_counts.apply_edits(token_counts.count_tokens(docs.limit(0), ranks), ranks).count() == 0


def test_edits_touch_few_characters(spark, small, ranks):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").where("n_chars > 3000")
    change = "array(struct(1500 as start, 1501 as end, 'new words' as text), null)"
    edited = token_counts.apply_edits(token_counts.count_tokens(docs, ranks).withColumn("edits", F.expr(change)), ranks)
    encoding = token_counts.Counter(ranks).encoding
    rows = edited.withColumn("n", token_counts.total()).collect()
    assert rows and all(r["n"] == len(encoding.encode_ordinary(r["text"])) for r in rows)
    assert all(0 < r["reencoded_chars"] < 1500 for r in rows)
    odd = spark.createDataFrame([(1, None, None), (2, "abc", [(-4, 99, None)])], "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    out = token_counts.apply_edits(token_counts.count_tokens(odd, ranks), ranks)
    assert [r["text"] for r in out.orderBy("doc_id").collect()] == ["", ""]
