"""Secret scans: credential patterns plus a randomness battery for keys without a known form."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklake.llm.words import computed_once

#: Kind: pattern, group whose length counts, fewest characters of that group.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*PATTERNS, "random"]

#: Runs of key characters that the battery tests.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Encodings from the narrowest to the widest alphabet; the first that fits a string is taken.
ENCODINGS = {"hex": DIGITS + "abcdef", "upper hex": DIGITS + "ABCDEF", "base32": UPPER + "234567",
             "base36": LOWER + DIGITS, "upper base36": UPPER + DIGITS,
             "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_",
             "mixed": UPPER + LOWER + DIGITS + "+/-_"}

#: Chance that two characters of ordinary words are equal.
WORD_COINCIDENCE = 0.065

#: Chance that a letter of ordinary words is one of A to F, and that a digit of ordinary numbers is one of 2 to 7.
HEX_LETTER, BASE32_DIGIT = 0.32, 0.6

#: Chance that ordinary text goes from a letter straight to a digit, or back, at a given place.
WORD_SWITCH = 0.05

#: Bins of -log10(p) for the corpus-wide false-discovery control.
BINS_PER_DECADE, MOST_DECADES = 20, 30


@dataclass(frozen=True)
class Battery:
    """False-discovery rate per encoding and length class, and the largest deviation of the two order tests."""

    false_discovery_rate: float = 0.001
    order_z: float = 3.3


def _found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of a pattern's matches in code points, as an array of structs.

    Positions follow from the lengths of the matches and of the text between them.
    """
    between = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(F.zip_with(between, whole, lambda b, w: F.struct(
        F.length(b).alias("gap"), F.length(w).alias("size"), w.alias("value"))), part,
        lambda s, p: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), s["value"].alias("value"),
                              (F.length(p) >= least).alias("counts")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,kind:int,end:int,value:string>>").alias("spans"))
    spans = F.aggregate(F.filter(sizes, lambda s: s["size"].isNotNull()), start, lambda done, s: F.struct(
        (done["at"] + s["gap"] + s["size"]).alias("at"),
        F.when(s["counts"], F.concat(done["spans"], F.array(F.struct(
            (done["at"] + s["gap"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
            (done["at"] + s["gap"] + s["size"]).alias("end"), s["value"].alias("value")))))
        .otherwise(done["spans"]).alias("spans"))).getField("spans")
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(start.getField("spans"))


def _normal_tail(z: Column) -> Column:
    """P(Z < z) by a logistic curve with an error below 0.0002."""
    x = F.greatest(F.least(z, F.lit(8.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(-1.5976 * x - 0.07056 * x * x * x))


def _log_make_up(value: Column, name: str) -> Column:
    """Log of the chance that ordinary text stays inside the encoding's alphabet and mixes letters and digits as much.

    The second part is Chernoff's bound on the number of places where a
    letter meets a digit.  Alphabets with separators hold most text, and ids
    in one case mix digits too, so there it counts only for strings in both
    cases.
    """
    n = F.length(value).cast("double")
    digits = n - F.length(F.translate(value, DIGITS, ""))
    inside = F.lit(0.0)
    if name in ("hex", "upper hex"):
        inside = (n - digits) * math.log(HEX_LETTER)
    elif name == "base32":
        inside = digits * math.log(BASE32_DIGIT)
    classes = F.translate(value, LOWER + UPPER + DIGITS, "a" * 52 + "0" * 10)
    share = (F.regexp_count(classes, F.lit("a0")) + F.regexp_count(classes, F.lit("0a"))) / (n - 1)
    rest = F.greatest(1 - share, F.lit(1e-9))
    mixed = F.when(share > WORD_SWITCH, (1 - n) * (
        share * F.log(share / WORD_SWITCH) + rest * F.log(rest / (1 - WORD_SWITCH)))).otherwise(0.0)
    if len(ENCODINGS[name]) > len(LOWER + DIGITS):
        mixed = F.when((F.lower(value) != value) & (F.upper(value) != value), mixed).otherwise(0.0)
    return inside + mixed


def _battery(value: Column) -> Column:
    """Test one string: its length class, -log10(p) bin, and the two order statistics.

    ``bin`` is small for ordinary words: p combines, by Fisher's method, the
    chance that a string whose characters repeat as in words is as evenly
    spread over its alphabet with the chance of its make-up.
    """
    def under(name: str, alphabet: str) -> Column:
        k = len(alphabet)
        n = F.length(value).cast("double")
        squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0), lambda s, c: s + F.pow(
            n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
        chi = k * squares / n - n
        excess = n * (max(k * WORD_COINCIDENCE, 1.6) - 1)
        even = _normal_tail((chi - (k - 1) - excess) / F.sqrt(2.0 * (k - 1) + 4 * excess))
        both = F.log(even) + _log_make_up(value, name)
        surprise = -(both + F.log(1 - both)) / math.log(10)
        high = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
        ones = n - F.length(F.replace(high, F.lit("1"), F.lit("")))
        zeros = n - ones
        runs = 1 + F.regexp_count(high, F.lit("01")) + F.regexp_count(high, F.lit("10"))
        expected = 1 + 2 * ones * zeros / n
        spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-9)))
        codes = F.transform(F.split(value, ""), lambda c: (F.instr(F.lit(alphabet), c) - (k + 1) / 2.0))
        return F.struct(
            F.lit(name).alias("encoding"),
            F.floor(F.log2(n / 20)).cast("int").alias("length_class"),
            F.least(F.floor(surprise * BINS_PER_DECADE), F.lit(BINS_PER_DECADE * MOST_DECADES))
            .cast("int").alias("bin"),
            F.abs((runs - expected) / spread).alias("runs_z"),
            _serial_z(codes, n).alias("serial_z"))

    out = under("mixed", ENCODINGS["mixed"])
    for name, alphabet in reversed([*ENCODINGS.items()][:-1]):
        out = F.when(F.translate(value, alphabet, "") == "", under(name, alphabet)).otherwise(out)
    return out


def _serial_z(codes: Column, n: Column) -> Column:
    """Lag-one correlation of centred character codes, in standard deviations."""
    sums = F.aggregate(codes, F.struct(F.lit(0.0).alias("square"), F.lit(0.0).alias("lagged"), F.lit(0.0).alias("last")),
                       lambda s, x: F.struct((s["square"] + x * x).alias("square"),
                                             (s["lagged"] + x * s["last"]).alias("lagged"),
                                             x.cast("double").alias("last")))
    return F.abs(sums["lagged"] / F.greatest(sums["square"], F.lit(1e-9)) * F.sqrt(n))


def _thresholds(tested: DataFrame, rate: float) -> dict[tuple[str, int], int]:
    """Smallest bin per encoding and length class at which the expected share of false finds stays under ``rate``.

    Benjamini-Hochberg on a histogram: the driver sees one row for each
    encoding, length class and bin, never the strings.  Encodings stand
    apart, so that many slugs and paths do not hide keys without separators.
    """
    counts: dict[tuple[str, int], dict[int, int]] = {}
    for row in tested.groupBy("encoding", "length_class", "bin").count().collect():
        counts.setdefault((row["encoding"], row["length_class"]), {})[row["bin"]] = row["count"]
    out = {}
    for group, bins in counts.items():
        total, above = sum(bins.values()), 0
        for b in sorted(bins, reverse=True):
            above += bins[b]
            if total * 10 ** (-b / BINS_PER_DECADE) <= rate * above:
                out[group] = b
    return out


def scan(docs: DataFrame, text: str = "text", battery: Battery = Battery()) -> DataFrame:
    """Add ``secrets``: spans (start, kind, end) in code points, end exclusive, by start.

    ``kind`` is a position in ``KINDS``.  Random-looking strings are added
    where they overlap no pattern match.  A NULL or empty text has no spans;
    other columns pass through.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = F.concat(*[_found(body, kind, *rule) for kind, rule in PATTERNS.items()])
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"]).alias("row")
    spans = docs.select(row, computed_once(plain(known)).alias("known"),
                        computed_once(_found(body, "random", CANDIDATE, 0, 20)).alias("candidates"))
    unknown = F.filter("candidates", lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = spans.select("row", "known", computed_once(F.transform(unknown, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        _battery(s["value"]).alias("test")))).alias("tests"))
    ordered = (F.col("test.runs_z") < battery.order_z) & (F.col("test.serial_z") < battery.order_z)
    limits = _thresholds(tested.select(F.explode("tests").alias("x")).select("x.test").where(ordered)
                         .select("test.encoding", "test.length_class", "test.bin"), battery.false_discovery_rate)

    def passes(s: Column) -> Column:
        t = s["test"]
        enough = F.lit(False)
        for (encoding, length_class), b in limits.items():
            enough = enough | ((t["encoding"] == encoding) & (t["length_class"] == length_class) & (t["bin"] >= b))
        return enough & (t["runs_z"] < battery.order_z) & (t["serial_z"] < battery.order_z)

    added = F.filter("tests", passes)
    return tested.select("row.*", F.sort_array(F.concat("known", plain(added))).alias("secrets"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``secrets`` by ``[kind]`` and drop that column; overlapping spans merge."""
    body = F.col(f"`{text}`")
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate("secrets", start, lambda d, s: F.struct(
        F.greatest(d["at"], s["end"]).alias("at"),
        F.when(s["start"] < d["at"], d["out"]).otherwise(F.concat(
            d["out"], F.substring(body, d["at"] + 1, s["start"] - d["at"]),
            F.lit("["), F.get(names, s["kind"]), F.lit("]"))).alias("out")))
    clean = F.concat(done["out"], F.substring(body, done["at"] + 1, F.length(body)))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(body)).drop("secrets")
