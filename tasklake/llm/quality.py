"""Quality rules: one projection of text ratios compared with a threshold table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.llm.words import BLANKS, computed_once, split_words, without_blanks

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for with as on be at by this a an are "
    "der die und das zu den mit ist von ein "
    "le la les de et des un une que est du en "
    "el los las y del se una por con"
).split()

#: Ratio name: smallest and largest value that a kept document may have.
THRESHOLDS = {
    "mean_word_chars": (2.0, 12.0),
    "symbols_per_word": (0.0, 0.1),
    "stop_word_ratio": (0.05, 1.0),
    "duplicate_line_ratio": (0.0, 0.5),
}

#: Shortest document in words, and the largest share of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _repeated_words(ordered: Column) -> Column:
    """Number of words inside windows whose hash occurs at least twice."""
    twice = F.filter(ordered, lambda x, i: (F.get(ordered, i - 1)["window"].eqNullSafe(x["window"]))
                     | (F.get(ordered, i + 1)["window"].eqNullSafe(x["window"])))
    covered = F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.when(ordered.isNull(), 0).otherwise(F.size(F.array_distinct(covered)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct column ``measures`` to ``docs``.

    A NULL text counts as empty: all its measures are zero.  Other columns
    pass through, whatever their names; an input column called ``measures``
    is replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "measures"]).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    out = docs.select(kept, body.alias("body"))
    out = out.withColumn("words", split_words(F.col("body")))
    out = out.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    out = out.withColumn("windows", F.slice(F.transform("hashes", lambda h, i: F.xxhash64(
        h, F.get("hashes", i + 1), F.get("hashes", i + 2))), 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
    # Only texts that repeat a window pay for the sort that finds its positions.
    out = out.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(x.alias("window"), i.alias("at"))))))
    out = out.withColumn("lines", F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""))
    measures = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(without_blanks(F.col("body"))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("ordered")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"))
    return out.select("row.*", computed_once(measures).alias("measures"))


def judge(docs: DataFrame, text: str = "text", thresholds: dict = THRESHOLDS) -> DataFrame:
    """Add ``measures``, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` marks texts that are too short or mostly repeat
    themselves.  ``kept`` also needs every ratio inside its thresholds.
    Empty and NULL texts fail; repeated rows are judged alike.
    """
    m = lambda name: F.col(f"measures.{name}")
    per_word = F.greatest(m("n_words"), F.lit(1))
    ratios = {
        "mean_word_chars": m("word_chars") / per_word,
        "symbols_per_word": m("n_symbols") / per_word,
        "stop_word_ratio": m("n_stop_words") / per_word,
        "duplicate_line_ratio": m("n_dup_lines") / F.greatest(m("n_lines"), F.lit(1)),
    }
    failed = (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > MAX_REPEATED_PERCENT * m("n_words"))
    passes = reduce(and_, (ratios[name].between(low, high) for name, (low, high) in thresholds.items()), ~failed)
    return measure(docs, text).withColumns({"base_failed": failed, "kept": passes})
